"""Every job by name, for the command line (``python -m tidewater``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import baskets, classify, customers, films, lines, news, posts, recommend, statuses

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "top_event_types": news.top_event_types_report,
    "describe_events": news.described_events,
    "events_by_actor_code": news.russian_and_american_events,
    "top_civilian_actors": news.top_civilian_actors_report,
    "top_civilian_actors_sql": news.top_civilian_actors_by_sql,
    "top_event_types_by_actor": news.top_event_types_per_actor_report,
    "actor_pair_relations": news.actor_pair_relation_report,
    "news_event_preview": news.news_event_preview_report,
    "post_schema": posts.post_schema_report,
    "post_bodies": posts.post_body_listing,
    "top_post_languages": posts.top_post_languages_report,
    "earliest_post": posts.earliest_post_time,
    "latest_post": posts.latest_post_time,
    "top_devices": posts.top_devices_report,
    "posts_by_author": posts.posts_by_named_author,
    "posts_per_author": posts.posts_per_author_report,
    "posts_with_mentions": posts.posts_with_mentions_listing,
    "posts_with_hashtags": posts.posts_with_hashtags_listing,
    "mention_counts": posts.mention_counts_report,
    "mention_influence": posts.mention_influence_report,
    "hashtag_counts": posts.hashtag_counts_report,
    "single_language_counts": posts.single_language_counts_report,
    "word_count": lines.word_count_report,
    "line_tokens": lines.line_token_listing,
    "number_token_counts": lines.number_token_count_report,
    "parse_hero_records": lines.hero_record_listing,
    "hero_line_quarantine": lines.hero_line_quarantine,
    "hero_parse_counts": lines.hero_parse_count_report,
    "hero_counts_by_id": lines.hero_counts_by_id_report,
    "hero_totals_by_name": lines.hero_totals_by_name_report,
    "parse_number_rows": lines.number_row_listing,
    "number_line_quarantine": lines.number_line_quarantine,
    "number_parse_counts": lines.number_parse_count_report,
    "number_row_stats": lines.number_row_stats_report,
    "number_totals": lines.number_totals_report,
    "distinct_numbers": lines.distinct_number_listing,
    "complete_invoice_lines": baskets.complete_invoice_line_listing,
    "invoice_baskets": baskets.invoice_basket_listing,
    "frequent_itemsets": baskets.frequent_itemset_listing,
    "labelled_itemsets": baskets.labelled_itemset_listing,
    "association_rules": baskets.association_rule_listing,
    "item_descriptions": baskets.item_description_listing,
    "basket_rules_report": baskets.basket_rules_report,
    "basket_offers": baskets.basket_offer_listing,
    "patient_features": classify.patient_feature_listing,
    "label_index": classify.label_index_listing,
    "patient_split": classify.patient_split_listing,
    "classifier_coefficients": classify.classifier_coefficient_listing,
    "classifier_predictions": classify.classifier_prediction_listing,
    "classifier_confusion_counts": classify.classifier_confusion_report,
    "diabetes_classifier_holdout": classify.classifier_holdout_report,
    "rating_corpus_profile": recommend.rating_corpus_profile_report,
    "ratings_with_personal": recommend.ratings_with_personal_listing,
    "rating_split": recommend.rating_split_listing,
    "rating_model_rmse": recommend.rating_model_rmse_report,
    "predict_ratings": recommend.held_out_prediction_listing,
    "personal_recommendation_report": recommend.personal_recommendation_report,
    "rating_factors": recommend.rating_factor_listing,
    "top_unseen_recommendations": recommend.top_unseen_recommendation_listing,
    "approx_distinct_users": recommend.approx_distinct_user_report,
    "rating_rmse_comparison": recommend.rating_rmse_comparison_report,
    "status_json_records": statuses.status_json_listing,
    "status_texts": statuses.status_text_listing,
    "char_bigrams": statuses.char_bigram_listing,
    "bigram_hash_counts": statuses.bigram_hash_count_listing,
    "status_archive": statuses.status_archive_listing,
    "train_text_clusters": statuses.train_text_cluster_report,
    "assign_clusters": statuses.cluster_assignment_listing,
    "cluster_majority_language": statuses.cluster_majority_language_report,
    "cluster_language_counts": statuses.cluster_language_count_report,
    "undeclared_language_labels": statuses.undeclared_language_label_listing,
    "hourly_language_activity": statuses.hourly_language_activity_report,
    "stream_cluster_filter": statuses.stream_cluster_filter_listing,
    "stream_batch_preview": statuses.stream_batch_preview_listing,
    "import_news_exports": news.news_export_import_report,
    "customer_segments": customers.customer_segment_report,
    "customer_retention": customers.customer_retention_report,
    "sales_report": customers.sales_report,
    "follow_up_purchases": customers.follow_up_purchase_report,
    "similar_films": films.similar_film_report,
    "ratings_against_history": films.rating_history_listing,
    "active_raters": films.active_rater_report,
    "newcomer_predictions": films.newcomer_prediction_listing,
    "recommendation_backtest": films.recommendation_backtest_report,
    "diabetes_model_selection": classify.classifier_selection_report,
    "conflict_episodes": news.conflict_episode_report,
    "trending_hashtags": posts.trending_hashtag_report,
    "post_languages": posts.post_language_listing,
}
