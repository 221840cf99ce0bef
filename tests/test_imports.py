from tidewater.operators.imports import import_news_exports
from tidewater.sources.schemas import FULL_NEWS_EVENTS, NEWS_EVENTS


def _line(event_id, **values):
    """An invented line of a full export."""
    return "\t".join([str(event_id), *(values.get(name, "") for name in FULL_NEWS_EVENTS.fieldNames()[1:])])


def test_import_keeps_each_event_once_and_sets_malformed_lines_aside(spark, tmp_path):
    odd = {"day": "20300101", "actor1_code": ' "USA ', "actor2_code": "\\N\\", "event_code": "010", "actor2_place": "a",
           "action_place": 'half "quoted', "date_added": "'", "source_url": "http://x.example/?a=b,c"}
    good = [_line(7, **odd), _line(-3), _line(9223372036854775807, actor1_name=" ", actor1_country="é😀")]
    bad = [_line("x1"), _line("9223372036854775808"), _line(""), _line(5) + "\t", "\t".join(_line(6).split("\t")[:40]), "no tabs", ""]
    (tmp_path / "a.export").write_text("\n".join(good + bad[:4]) + "\n")
    (tmp_path / "b.export").write_text("\n".join(good[:2] + bad[4:]) + "\n")
    found = import_news_exports(spark, str(tmp_path))
    events = {r.event_id: {k: v for k, v in r.asDict().items() if v is not None} for r in found.events.collect()}
    assert found.events.count() == 3 and found.events.columns == NEWS_EVENTS.fieldNames()
    assert events == {
        7: {"event_id": 7, "day": "20300101", "actor_code": ' "USA ', "actor2_code": "\\N\\", "event_code": "010", "actor2_place": "a",
            "action_place": 'half "quoted', "date_added": "'", "source_url": "http://x.example/?a=b,c"},
        -3: {"event_id": -3}, 9223372036854775807: {"event_id": 9223372036854775807, "actor_name": " ", "actor_country": "é😀"}}
    assert sorted(r.value for r in found.malformed.collect()) == sorted(bad)
    assert tuple(found.counts.first()) == (5, 7)


def test_import_of_an_empty_export(spark, tmp_path):
    (tmp_path / "empty.export").write_text("")
    found = import_news_exports(spark, str(tmp_path))
    assert found.events.count() == found.malformed.count() == 0 and tuple(found.counts.first()) == (0, 0)
