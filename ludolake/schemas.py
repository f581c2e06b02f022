"""Declared schemas of the raw landed tables.

Schemas are declared, never inferred, so a drifted file fails loudly instead of
silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_SCHEMAS: dict[str, str] = {
    "store_details_raw": (
        "type string, name string, steam_appid bigint, required_age int, is_free boolean, "
        "detailed_description string, supported_languages string, developers string, "
        "publishers string, dlc string, categories string, genres string, "
        "pc_requirements_minimum string, price_overview_initial bigint, price_overview_final bigint, "
        "price_overview_discount_percent int, metacritic_score int, recommendations_total bigint, "
        "release_date_date string, ingest_seq bigint"
    ),
    "usage_stats_raw": (
        "appid bigint, name string, developer string, publisher string, score_rank double, "
        "positive int, negative int, userscore int, owners string, average_forever int, "
        "average_2weeks int, median_forever int, median_2weeks int, price bigint, "
        "initialprice bigint, discount int, languages string, genre string, ccu int, "
        "tags_indie int, tags_action int, tags_singleplayer int, ingest_seq bigint"
    ),
    "owner_lines_raw": "title string, players_estimate string, steam_app_id string, ingest_seq bigint",
    "store_listing_raw": (
        "title1 string, link string, title string, genres string, developer string, "
        "publisher string, franchise string, tot_ratings double, pos_ratings double, "
        "neg_ratings double, pos_ratings_perc double, link_gamestat string, revenue double, "
        "ingest_seq bigint"
    ),
    "studios_raw": (
        "developer_name string, city string, administrative_division string, country string, "
        "established_since string, notable_games string, notes string, developer_type string, "
        "ingest_seq bigint"
    ),
    "films_raw": (
        "index bigint, adult boolean, backdrop_path string, genre_ids string, id bigint, "
        "original_language string, original_title string, overview string, popularity double, "
        "poster_path string, release_date string, title string, video boolean, "
        "vote_average double, vote_count bigint, fetched_at timestamp"
    ),
    "shows_raw": (
        "index bigint, backdrop_path string, first_air_date string, genre_ids string, id bigint, "
        "name string, origin_country string, original_language string, original_name string, "
        "overview string, popularity double, poster_path string, vote_average double, "
        "vote_count bigint, fetched_at timestamp"
    ),
    "film_genres": "id int, name string",
    "show_genres": "id int, name string",
    "stream_polls": (
        "id bigint, user_id bigint, user_login string, user_name string, game_id bigint, "
        "game_name string, type string, title string, viewer_count bigint, started_at timestamp, "
        "language string, thumbnail_url string, tag_ids string, is_mature boolean, "
        "snapshot_ts timestamp, ingest_seq bigint"
    ),
    "store_pages": "page_id bigint, url string, html string, fetched_at timestamp",
    "api_payloads": (
        "payload_id bigint, source string, request_key string, requested_at timestamp, body string"
    ),
}

#: The fixed 19-column usage-statistics record; later tag columns are not part of it.
USAGE_RECORD_COLUMNS = [
    "appid", "name", "developer", "publisher", "score_rank", "positive", "negative",
    "userscore", "owners", "average_forever", "average_2weeks", "median_forever",
    "median_2weeks", "price", "initialprice", "discount", "languages", "genre", "ccu",
]


def raw_schema(name: str) -> StructType:
    """The declared schema of one raw table as a ``StructType`` (needs a session)."""
    return StructType.fromDDL(RAW_SCHEMAS[name])
