"""What the feeds held at any time: changes of the fact by day, and versions of profiles.

A file is captured again and again under the same path, and each capture replaces
the one before.  So every capture holds for a period: from its day to the day of
the next capture, exclusive.  Entries and favourites inherit the periods of their
files.  Where the periods of equal entries touch, they are one; an entry then
changes only where its own period or that of its owner's favourite begins or ends.
No day's fact is computed from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.neighbours import with_previous
from starloom.plans.fact import JOIN_KEY
from starloom.plans.lists import ENTRY_COLUMNS, classify_pages, parse_page_files, page_entries, staged_entry_columns
from starloom.plans.profiles import favorites_table, parse_profiles, user_columns, with_problem
from starloom.schemas import ANIME_LIST
from starloom.sources.feeds import LIST_PAGES, PROFILES, read_feed

OPEN = "DATE'9999-12-31'"  # the end of a period that has none yet
PERIOD = ["start", "until"]

# Sorted periods, joined where one begins before or when the last one ends.
_JOIN_PERIODS = """
aggregate(array_sort({periods}), cast(array() AS array<struct<start: date, until: date>>), (joined, next) ->
  if(size(joined) > 0 AND next.start <= try_element_at(joined, -1).until,
     concat(slice(joined, 1, size(joined) - 1), array(struct(
       element_at(joined, -1).start AS start, greatest(element_at(joined, -1).until, next.until) AS until))),
     concat(joined, array(next))))
"""

# What happens to an entry in one of its periods (``entry``), given the periods in which it is a favourite.
_CHANGES = f"""
flatten(array(
  array(struct(entry.start AS day, 'added' AS change,
               exists(liked, p -> p.start <= entry.start AND entry.start < p.until) AS favorite)),
  flatten(transform(filter(liked, p -> entry.start < p.start AND p.start < entry.until), p -> array(
    struct(p.start AS day, 'removed' AS change, false AS favorite),
    struct(p.start AS day, 'added' AS change, true AS favorite)))),
  flatten(transform(filter(liked, p -> entry.start < p.until AND p.until < entry.until), p -> array(
    struct(p.until AS day, 'removed' AS change, true AS favorite),
    struct(p.until AS day, 'added' AS change, false AS favorite)))),
  filter(array(struct(entry.until AS day, 'removed' AS change,
                      exists(liked, p -> p.start < entry.until AND entry.until <= p.until) AS favorite)),
         end -> end.day < {OPEN})))
"""


def utc_day(time: Column) -> Column:
    """The UTC day of a timestamp in any session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def capture_periods(files: DataFrame) -> DataFrame:
    """``(path, fetched_at, start, until)`` of the last capture of each path and day.

    Only paths and times are shuffled, and a path has at most one row a day.
    """
    days = files.groupBy("path", utc_day(F.col("fetched_at")).alias("start")).agg(F.max("fetched_at").alias("fetched_at"))
    following = F.lead("start").over(Window.partitionBy("path").orderBy("start"))
    return days.where("start is not null").select(
        "path", "fetched_at", "start", F.coalesce(following, F.expr(OPEN)).alias("until")
    )


def entry_periods(files: DataFrame) -> DataFrame:
    """Distinct staged entries with the array ``periods`` in which some page held them."""
    pages = classify_pages(parse_page_files(files)).join(capture_periods(files), ["path", "fetched_at"])
    accepted = page_entries(pages, *PERIOD).where(F.col("entry_problem").isNull())
    entries = accepted.select(*staged_entry_columns(), F.struct(*PERIOD).alias("period"))
    # Partitioned by the key of the join with favourites, which the grouping can use as well.
    return entries.repartition(*JOIN_KEY).groupBy(*ENTRY_COLUMNS).agg(F.collect_set("period").alias("periods"))


def favorite_periods(files: DataFrame) -> DataFrame:
    """Distinct favourites with the array ``liked`` of disjoint periods in which a profile named them."""
    named = with_problem(parse_profiles(files)).where(F.col("problem").isNull())
    dated = favorites_table(named.join(capture_periods(files), ["path", "fetched_at"]), *PERIOD)
    periods = dated.where(F.col("animeID").isNotNull()).groupBy(*JOIN_KEY).agg(F.collect_set(F.struct(*PERIOD)).alias("periods"))
    return periods.select(*JOIN_KEY, F.expr(_JOIN_PERIODS.format(periods="periods")).alias("liked"))


def fact_changes(pages: DataFrame, profile_files: DataFrame) -> DataFrame:
    """The fact rows that each UTC day's captures add or remove.

    A row whose ``favorite`` changes is removed and added again on that day.
    """
    joined = entry_periods(pages).join(favorite_periods(profile_files), JOIN_KEY, "left")
    none = F.expr("cast(array() AS array<struct<start: date, until: date>>)")
    present = joined.withColumn("liked", F.coalesce("liked", none)).select(
        *ENTRY_COLUMNS, "liked", F.explode(F.expr(_JOIN_PERIODS.format(periods="periods"))).alias("entry")
    )
    changes = present.select(*ENTRY_COLUMNS, F.explode(F.expr(_CHANGES)).alias("c"))
    return changes.select("c.day", "c.change", *ENTRY_COLUMNS, "c.favorite")


def apply_changes(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """The fact after some days' changes; the days may come in any order, each once."""
    added = changes.select(*ANIME_LIST.columns, F.when(F.col("change") == "added", 1).otherwise(-1).alias("times"))
    both = fact.select(*ANIME_LIST.columns, F.lit(1).alias("times")).union(added)
    return both.groupBy(*ANIME_LIST.columns).agg(F.sum("times").alias("times")).where("times > 0").drop("times")


def profile_versions(files: DataFrame) -> DataFrame:
    """Every version of each user's profile and favourites with the period in which it held.

    A version lasts while captures repeat it; going back to earlier values opens a
    new one.  Of captures at the same time, the one with the greatest path counts.
    """
    valid = with_problem(parse_profiles(files)).where(F.col("problem").isNull())
    liked = F.array_sort(F.array_distinct(F.array_compact(F.col("profile.favorites.anime.mal_id"))))
    captures = valid.select(
        *user_columns(F.col("profile")), F.coalesce(liked, F.expr("cast(array() AS array<bigint>)")).alias("favorites"),
        "fetched_at", "path",
    )
    values = [name for name in captures.columns if name not in ("user_id", "fetched_at", "path")]
    chosen = captures.groupBy("user_id", "fetched_at").agg(F.max_by(F.struct(*values), "path").alias("version"))
    compared = with_previous(chosen, ["user_id"], [F.col("fetched_at")], ["version"])
    begun = compared.where(~F.col("version").eqNullSafe(F.col("previous.version"))).drop("previous")
    # In falling order, the row before is the next version.
    periods = with_previous(begun, ["user_id"], [F.col("fetched_at").desc()], ["fetched_at"])
    return periods.select(
        "user_id", "version.*", F.col("fetched_at").alias("valid_from"), F.col("previous.fetched_at").alias("valid_to")
    )


# ---------------------------------------------------------------- jobs over a feed root

def fact_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """All changes of the fact since the first capture, by day."""
    return fact_changes(read_feed(spark, root, LIST_PAGES), read_feed(spark, root, PROFILES))


def user_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of every user's profile and favourites."""
    return profile_versions(read_feed(spark, root, PROFILES))
