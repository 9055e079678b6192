"""Schemas of the raw feeds, the parsed literals and the ten warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 31 columns of a catalog CSV record, in the order the downloader writes them.
CATALOG_COLUMNS = [
    "animeID", "request_cached", "title", "title_english", "title_japanese",
    "title_synonyms", "image_url", "type", "source", "episodes",
    "status", "airing", "aired", "duration", "rating", "score",
    "scored_by", "rank", "popularity", "members", "favorites",
    "background", "premiered", "broadcast", "related", "producer",
    "licensor", "studio", "genre", "opening_theme", "ending_theme",
]

# Parsed types of the literal cells of a catalog record.
AIRED_TYPE = "struct<`from`:string,`to`:string>"
RELATED_TYPE = "map<string,array<struct<mal_id:bigint,type:string>>>"
COMPANY_LIST_TYPE = "array<struct<mal_id:int,name:string>>"
TEXT_LIST_TYPE = "array<string>"

# The six literal cells whose failure quarantines a catalog record, with types.
STAGED_LITERALS = {
    "aired": AIRED_TYPE,
    "related": RELATED_TYPE,
    "producer": COMPANY_LIST_TYPE,
    "licensor": COMPANY_LIST_TYPE,
    "studio": COMPANY_LIST_TYPE,
    "genre": COMPANY_LIST_TYPE,
}
# The three further literal cells that are parsed but never staged.
TEXT_LITERALS = {
    "title_synonyms": TEXT_LIST_TYPE,
    "opening_theme": TEXT_LIST_TYPE,
    "ending_theme": TEXT_LIST_TYPE,
}

# Longest title the warehouse accepts, in characters.
MAX_TITLE_CHARS = 500
# Longest list-entry priority the warehouse accepts, in characters.
MAX_PRIORITY_CHARS = 20

# Fields of a list page body that staging reads.
LIST_ENTRY_TYPE = (
    "struct<mal_id:bigint,watching_status:int,score:int,watched_episodes:int,"
    "is_rewatching:boolean,watch_start_date:string,watch_end_date:string,"
    "days:bigint,priority:string>"
)
LIST_PAGE_BODY_TYPE = f"struct<anime:array<{LIST_ENTRY_TYPE}>>"

# Fields of a profile body that staging reads.
PROFILE_BODY_TYPE = (
    "struct<user_id:bigint,username:string,last_online:string,gender:string,"
    "birthday:string,location:string,joined:string,"
    "anime_stats:struct<total_entries:bigint>,"
    "favorites:struct<anime:array<struct<mal_id:bigint>>>>"
)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: typed columns, keys used by checks and storage layout."""

    name: str
    ddl: str
    not_null: tuple[str, ...]
    check_keys: tuple[str, ...]
    dist_key: str | None
    sort_key: str
    max_chars: tuple[tuple[str, int], ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)

    @property
    def fields(self) -> list[tuple[str, str]]:
        """``(name, type)`` pairs of the DDL, readable without a session."""
        parts, depth, current = [], 0, ""
        for ch in self.ddl:
            depth += ch in "(<"
            depth -= ch in ")>"
            if ch == "," and depth == 0:
                parts.append(current)
                current = ""
            else:
                current += ch
        parts.append(current)
        return [tuple(p.strip().split(" ", 1)) for p in parts]

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]


ANIMES = TableSpec(
    "animes",
    "animeID bigint, title string, title_english string, type string, source string, "
    "episodes decimal(18,0), status string, duration string, rating string, score float, "
    "scored_by decimal(18,0), members int, favorites int, aired_from date, aired_to date, "
    "broadcast string, premiered string",
    not_null=("animeID",), check_keys=("animeID",), dist_key=None, sort_key="animeID",
    max_chars=(("title", MAX_TITLE_CHARS), ("title_english", MAX_TITLE_CHARS)),
)
ANIME_RELATIONS = TableSpec(
    "anime_relations",
    "animeID bigint, relation string, id_relation bigint, relation_type string",
    not_null=("animeID",), check_keys=("animeID",), dist_key="animeID", sort_key="animeID",
)
PRODUCERS = TableSpec(
    "producers", "animeID bigint, producer_id int, producer_name string",
    not_null=("animeID",), check_keys=("animeID",), dist_key="animeID", sort_key="animeID",
)
LICENSORS = TableSpec(
    "licensors", "animeID bigint, licensor_id int, licensor_name string",
    not_null=("animeID",), check_keys=("animeID",), dist_key="animeID", sort_key="animeID",
)
STUDIOS = TableSpec(
    "studios", "animeID bigint, studio_id int, studio_name string",
    not_null=("animeID",), check_keys=("animeID",), dist_key="animeID", sort_key="animeID",
)
GENRES = TableSpec(
    "genres", "animeID bigint, genre_id int, genre_name string",
    not_null=("animeID",), check_keys=("animeID",), dist_key="animeID", sort_key="animeID",
)
_ENTRY_DDL = (
    "username string, animeID bigint, watching_status int, score int, watched_episodes int, "
    "is_rewatching boolean, watch_start_date date, watch_end_date date, days bigint, "
    "priority string"
)
STAGING_ANIME_LIST = TableSpec(
    "staging_anime_list", _ENTRY_DDL,
    not_null=("username", "animeID", "watching_status", "is_rewatching"),
    check_keys=("animeID", "username"), dist_key="username", sort_key="animeID",
    max_chars=(("priority", MAX_PRIORITY_CHARS),),
)
USERS = TableSpec(
    "users",
    "user_id bigint, username string, last_online timestamp_ntz, gender string, "
    "birthday date, location string, joined date",
    not_null=("user_id", "username"), check_keys=("username",), dist_key=None, sort_key="username",
)
STAGING_FAVORITE = TableSpec(
    "staging_favorite", "username string, animeID bigint",
    not_null=("username",), check_keys=("animeID", "username"), dist_key="username",
    sort_key="animeID",
)
ANIME_LIST = TableSpec(
    "anime_list", _ENTRY_DDL + ", favorite boolean",
    not_null=("username", "animeID", "watching_status", "is_rewatching", "favorite"),
    check_keys=("animeID", "username"), dist_key="username", sort_key="animeID",
    max_chars=(("priority", MAX_PRIORITY_CHARS),),
)

# The nine staged tables in the order reports list them, then the fact.
STAGED_TABLES = (
    ANIMES, ANIME_RELATIONS, PRODUCERS, LICENSORS, STUDIOS, GENRES,
    STAGING_ANIME_LIST, USERS, STAGING_FAVORITE,
)
ALL_TABLES = STAGED_TABLES + (ANIME_LIST,)
TABLES_BY_NAME = {spec.name: spec for spec in ALL_TABLES}
