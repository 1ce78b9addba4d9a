"""Every job by name, each a function ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from sluice.plans import catalog, feeds, files, insights, literals, rankings, repair, sentiment, text, topics, trends
from sluice.streaming import jobs as streaming

JOBS = {
    # title index
    "catalog_current": catalog.catalog_current,
    "catalog_current_metrics_only": catalog.catalog_current_metrics_only,
    "catalog_current_from_files": files.catalog_current_from_files,
    "upsert_partial": catalog.upsert_partial,
    "upsert_metrics_only": catalog.upsert_metrics_only,
    "key_fold": catalog.key_fold,
    "index_update_export": catalog.index_update_export,
    "first_n": catalog.first_n,
    "delete_by_keys": catalog.delete_by_keys,
    "index_delete_export": catalog.index_delete_export,
    "feeds_to_indexes": feeds.feeds_to_indexes,
    # ranking index
    "ranking_current": rankings.ranking_current,
    "ranking_current_from_files": files.ranking_current_from_files,
    "ranking_update_export": rankings.ranking_update_export,
    "ranking_growth": rankings.ranking_growth,
    "ranking_daily_snapshot": rankings.ranking_daily_snapshot,
    # feed responses
    "feed_movie_pages": feeds.feed_movie_pages,
    "feed_tv_pages": feeds.feed_tv_pages,
    "feed_ranking_snapshot": feeds.feed_ranking_snapshot,
    "ranking_guard": feeds.ranking_guard,
    "ranking_flatten": feeds.ranking_flatten,
    "response_unwrap": feeds.response_unwrap,
    "response_rejects": feeds.response_rejects,
    "envelope_wrap": feeds.envelope_wrap,
    "topic_route": feeds.topic_route,
    "feed_requests": feeds.feed_requests,
    "json_encode": feeds.json_encode,
    "topic_publish": feeds.topic_publish,
    "feeds_to_landing": feeds.feeds_to_landing,
    # topic messages and landing
    "json_decode": topics.json_decode,
    "message_rejects": topics.message_rejects,
    "messages_to_landing": topics.messages_to_landing,
    "landing_write": topics.landing_write,
    "landing_key": topics.landing_key,
    "latest_page": topics.latest_page,
    "envelope_explode": topics.envelope_explode,
    "catalog_union": topics.catalog_union,
    "landing_titles": topics.landing_titles,
    "default_empty_dates": topics.default_empty_dates,
    "default_empty_strings": topics.default_empty_strings,
    "update_projection": topics.update_projection,
    # landed files
    "landing_scan": files.landing_scan,
    "landing_select": files.landing_select,
    "landing_file_rejects": files.landing_file_rejects,
    "files_to_landing": files.files_to_landing,
    "index_daily_loads": files.index_daily_loads,
    # repairs
    "index_repair": repair.index_repair,
    "landing_backfill": repair.landing_backfill,
    # analyses
    "title_daily_snapshot": insights.title_daily_snapshot,
    "catalog_key_clashes": insights.catalog_key_clashes,
    "title_field_drift": insights.title_field_drift,
    "feed_volume_daily": insights.feed_volume_daily,
    "distinct_titles_approx": insights.distinct_titles_approx,
    "index_load_changes": insights.index_load_changes,
    "title_popularity_trend": insights.title_popularity_trend,
    "page_copy_drift": insights.page_copy_drift,
    "ranking_movers": insights.ranking_movers,
    "index_orphans": insights.index_orphans,
    "title_history": trends.title_history,
    "title_rank_in_feed": trends.title_rank_in_feed,
    "genre_daily_trend": trends.genre_daily_trend,
    "landing_gaps": trends.landing_gaps,
    # literal lists
    "literal_list_explode": literals.literal_list_explode,
    "literal_list_rejects": literals.literal_list_rejects,
    # text
    "text_featurize": text.text_featurize,
    "clean_text_features": text.clean_text_features,
    "tokenize": text.tokenize,
    "hashing_tf": text.hashing_tf,
    "idf_fit": text.idf_fit,
    "idf_weight": text.idf_weight,
    "label_index": text.label_index,
    "label_counts": text.label_counts,
    "tfidf_wide": text.tfidf_wide,
    "title_sentiment": sentiment.title_sentiment,
    "sentiment_model": sentiment.sentiment_model,
    "sentiment_evaluation": sentiment.sentiment_evaluation,
    "text_clean": text.text_clean,
    "remove_stopwords": text.remove_stopwords,
    "strip_punctuation": text.strip_punctuation,
    "strip_non_ascii": text.strip_non_ascii,
    "strip_doubled_quotes": text.strip_doubled_quotes,
    "lowercase": text.lowercase,
    "null_to_empty": text.null_to_empty,
    "stopword_scan": text.stopword_scan,
    # streaming
    "stream_catalog_current": streaming.stream_catalog_current,
    "stream_ranking_current": streaming.stream_ranking_current,
    "stream_land": streaming.stream_land,
    "landing_compact": streaming.landing_compact,
    "stream_feeds_to_landing": streaming.stream_feeds_to_landing,
    "stream_poll": streaming.stream_poll,
    "stream_topic_publish": streaming.stream_topic_publish,
    "stream_text_clean": streaming.stream_text_clean,
    "topic_subscribe": streaming.topic_subscribe,
    "custom_feed": streaming.custom_feed,
    "custom_batch_handler": streaming.custom_batch_handler,
}
