"""The tool-run registry: a change feed of run records, merged into tables.

A run has one record when opened and another when closed; later versions may
amend the end reason. Rows equal in ``unit_id`` and ``updated_at`` are copies,
so "latest version" is a deterministic, order-free reduction: merging is
idempotent, commutative and associative, and replaying or re-batching the
feed gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.columns import normalise_text
from wearline.operators.ingest import latest_versions
from wearline.schemas import TOOL_RUNS

CURRENT_COLUMNS = TOOL_RUNS.fieldNames() + ["is_open"]
END_REASONS = ["failure", "planned_swap"]


def conform_runs(feed: DataFrame) -> DataFrame:
    return feed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TOOL_RUNS.fields])


def end_reason_key(c: str = "end_reason"):
    """End reason trimmed and case-folded, for comparisons."""
    return F.lower(F.trim(F.col(c)))


def tool_runs_current(feed: DataFrame) -> DataFrame:
    """Current state of every run: its latest version, material normalised, ``is_open`` added."""
    latest = latest_versions(conform_runs(feed), key=["unit_id"], version="updated_at")
    return latest.withColumns(
        {"material": normalise_text("material"), "is_open": F.col("ended_at").isNull()}
    ).select(*CURRENT_COLUMNS)


def merge_tool_runs(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Upsert a batch of registry changes into a current-state table.

    Rows of ``current`` are themselves latest versions, so the union reduced
    again by ``updated_at`` is the current state of all changes seen so far.
    """
    changes = conform_runs(changes)
    if current is None:
        return tool_runs_current(changes)
    return tool_runs_current(current.select(*TOOL_RUNS.fieldNames()).unionByName(changes))


HISTORY_COLUMNS = ["unit_id", "version", "valid_from", "valid_to", "is_current", "ended_at", "end_reason"]


def _history_of(versions: DataFrame) -> DataFrame:
    w = Window.partitionBy("unit_id").orderBy("valid_from")
    return versions.withColumns(
        {"version": F.row_number().over(w), "valid_to": F.lead("valid_from").over(w)}
    ).withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)


def run_history(feed: DataFrame) -> DataFrame:
    """Validity intervals of every version of every run record (slowly changing dimension).

    A run has a handful of versions, so the per-run window is small whatever the
    size of the fleet.
    """
    versions = (
        conform_runs(feed)
        .dropDuplicates(["unit_id", "updated_at"])
        .select("unit_id", F.col("updated_at").alias("valid_from"), "ended_at", "end_reason")
    )
    return _history_of(versions)


def merge_run_history(history: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge new record versions into a history table, closing the previous intervals.

    The stored versions and the new ones are unioned, repeats dropped and each
    run renumbered; a run has a handful of versions, so this is one shuffle of
    a small table. Applying the same batch twice changes nothing.
    """
    new = (
        conform_runs(changes)
        .dropDuplicates(["unit_id", "updated_at"])
        .select("unit_id", F.col("updated_at").alias("valid_from"), "ended_at", "end_reason")
    )
    if history is None:
        return _history_of(new)
    old = history.select("unit_id", "valid_from", "ended_at", "end_reason")
    return _history_of(old.unionByName(new).dropDuplicates(["unit_id", "valid_from"]))


def registry_rules() -> dict:
    """Registry rules by name; a record may break several."""
    c = F.col
    return {
        "ended_before_start": c("ended_at") < c("started_at"),
        "reason_without_end": c("ended_at").isNull() != c("end_reason").isNull(),
        "unknown_reason": c("end_reason").isNotNull() & ~end_reason_key().isin(*END_REASONS),
        "bad_setting": (c("tool_diameter_mm") <= 0)
        | (c("rpm") <= 0)
        | (c("feed_rate_mm_rev") <= 0)
        | (c("depth_of_cut_mm") <= 0),
        "update_before_start": c("updated_at") < c("started_at"),
    }


def validate_tool_runs(feed: DataFrame) -> DataFrame:
    """Quarantine table: one row per distinct record and rule it breaks."""
    records = conform_runs(feed).dropDuplicates(["unit_id", "updated_at"])
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in registry_rules().items()]),
        lambda x: x.isNotNull(),
    )
    return records.select("unit_id", "updated_at", F.explode(broken).alias("rule"))


def quarantined_records(feed: DataFrame) -> DataFrame:
    """The distinct records that break at least one rule, with the list of rules."""
    v = validate_tool_runs(feed).groupBy("unit_id", "updated_at").agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    return conform_runs(feed).dropDuplicates(["unit_id", "updated_at"]).join(v, ["unit_id", "updated_at"], "inner")


# Reference SQL (DuckDB) of the current run table, as the body of a CTE over raw ``tool_runs``.
CURRENT_RUNS_SQL = (
    "SELECT unit_id, machine_code, line_id, lower(trim(regexp_replace(material, '\\s+', ' ', 'g'))) AS material, "
    "tool_diameter_mm, rpm, feed_rate_mm_rev, depth_of_cut_mm, coolant_nominal_Lmin, started_at, ended_at, "
    "end_reason, updated_at, notes, ended_at IS NULL AS is_open "
    "FROM (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY updated_at DESC) AS _rn FROM tool_runs) "
    "WHERE _rn = 1"
)

TOOL_RUNS_MERGE_SQL = f"WITH runs AS ({CURRENT_RUNS_SQL}) SELECT * FROM runs"

RUN_HISTORY_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT ON (unit_id, updated_at) unit_id, updated_at, ended_at, end_reason FROM tool_runs)
SELECT unit_id,
       CAST(row_number() OVER (PARTITION BY unit_id ORDER BY updated_at) AS INTEGER) AS version,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY unit_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY unit_id ORDER BY updated_at) IS NULL AS is_current,
       ended_at, end_reason
FROM v
"""

TOOL_RUNS_VALIDATION_SQL = """
WITH r AS (SELECT DISTINCT ON (unit_id, updated_at) * FROM tool_runs),
checks AS (
  SELECT unit_id, updated_at, 'ended_before_start' AS rule, ended_at < started_at AS broken FROM r
  UNION ALL SELECT unit_id, updated_at, 'reason_without_end', (ended_at IS NULL) <> (end_reason IS NULL) FROM r
  UNION ALL SELECT unit_id, updated_at, 'unknown_reason',
    end_reason IS NOT NULL AND lower(trim(end_reason)) NOT IN ('failure', 'planned_swap') FROM r
  UNION ALL SELECT unit_id, updated_at, 'bad_setting',
    tool_diameter_mm <= 0 OR rpm <= 0 OR feed_rate_mm_rev <= 0 OR depth_of_cut_mm <= 0 FROM r
  UNION ALL SELECT unit_id, updated_at, 'update_before_start', updated_at < started_at FROM r
)
SELECT unit_id, updated_at, rule FROM checks WHERE broken
"""
