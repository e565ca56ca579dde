"""Reference SQL for DuckDB, over the input tables registered as views by their names.

Each file under ``sql/`` states independently, in plain SQL, what one job returns;
tests run the job and the SQL over the same inputs and compare the rows. Jobs whose
result depends on arrival-ordered state (place founding, inserts of unseen keys
across tables) are checked against brute-force models in the tests instead.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

# Job name -> the SQL file that computes the same rows.
SQL_FILES = {
    "decode_payloads": "envelope_decoding.sql",
    "flatten_tips": "tip_items.sql",
    "flatten_photos": "photo_items.sql",
    "checkin_snapshots": "checkin_snapshots.sql",
    "flatten_venues": "venue_rows.sql",
    "venue_categories": "first_categories.sql",
    "read_delimited": "delimited_people.sql",
    "filter_rows": "filtered_people.sql",
    "geocode_keywords": "keyword_gazetteer_matches.sql",
    "radius_join": "venue_pairs.sql",
    "tag_by_keyword": "seed_keyword_tags.sql",
    "count_containing": "seed_keyword_counts.sql",
    "clean_tweet_export": "cleaned_export.sql",
    "facebook_comments": "facebook_comment_rows.sql",
    "facebook_posts": "facebook_post_rows.sql",
    "facebook_users": "facebook_authors.sql",
    "facebook_pages": "facebook_page_rows.sql",
    "popular_hours": "popular_hour_rows.sql",
    "read_json_documents": "json_document_shapes.sql",
    "autocomplete_keywords": "keyword_completions.sql",
    "pick_candidate": "keyword_best_candidate.sql",
    "first_photo_per_id": "first_photo_items.sql",
    "unnest_items": "item_list_elements.sql",
    "normalize_coordinates": "geolocation_texts.sql",
    "flatten_tweets": "tweet_elements.sql",
    "twitter_users": "tweet_authors.sql",
    "foursquare_users": "foursquare_authors.sql",
    "busy_hours": "venue_busy_hours.sql",
}


def sql_text(file_name: str) -> str:
    return (_SQL_DIR / file_name).read_text()


ORACLE_SQL: dict[str, str] = {name: sql_text(f) for name, f in SQL_FILES.items()}
