"""Record validation, correction, de-duplication and quarantine.

Every raw record gets exactly one outcome: ``clean`` or the first reason it is
rejected, in this order::

    invalid_date, invalid_state_code, invalid_cured, invalid_death,
    invalid_positive, sentinel_code, invalid_name, duplicate_key

The row rules are Column expressions evaluated in one projection.  The key rule
(first valid record per corrected code and day wins) is an aggregate: the
smallest ``(order..., content hash)`` per key is found with a partial
(map-side) ``min`` so a hot key is collapsed before the shuffle, and each
record then looks up whether it is one of these.  Only duplicates are joined to
their key's winner (AQE splits a skewed key).  No window holds a whole key's
rows in one task, and no step depends on the order in which rows arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow import session as _session
from tallyflow.functions.fixes import code_rule_applies, fixed_code, fixed_name, is_sentinel_code
from tallyflow.functions.parsing import parse_date_key, strict_int
from tallyflow.operators.partitioning import spread_thin_input
from tallyflow.presets import NATIONAL, Rules

OUTCOMES = ("invalid_date", "invalid_state_code", "invalid_cured", "invalid_death",
            "invalid_positive", "sentinel_code", "invalid_name", "duplicate_key", "clean")

# Columns added by the row rules.
ROW_RULE_COLUMNS = ("date", "fixed_code", "fixed_name", "cured_value", "death_value",
                    "positive_value", "reason")


def apply_row_rules(records: DataFrame, rules: Rules = NATIONAL,
                    date_key: str = "date_key") -> DataFrame:
    """Add the parsed and corrected values and the first row-level reject reason.

    ``reason`` is null for records that pass every row rule; such records still
    compete for their key.  The parsed values are kept for every row, so callers
    can report them; only the outcome says whether a row is clean.

    Each field is parsed once, in a first projection; the reason is then
    derived from the parsed columns with plain null checks.
    """
    code, name, dkey = F.col("state_code"), F.col("state_name"), F.col(date_key)
    parsed = records.select(
        "*",
        parse_date_key(dkey).alias("date"),
        strict_int(code).alias("_code_value"),
        strict_int("cured").alias("cured_value"),
        strict_int("death").alias("death_value"),
        strict_int("positive").alias("positive_value"),
        fixed_code(code, name, dkey, rules).alias("fixed_code"),
        fixed_name(name, rules).alias("fixed_name"))
    reason = (
        F.when(F.col("date").isNull(), F.lit("invalid_date"))
        .when(F.col("_code_value").isNull(), F.lit("invalid_state_code"))
        .when(F.col("cured_value").isNull(), F.lit("invalid_cured"))
        .when(F.col("death_value").isNull(), F.lit("invalid_death"))
        .when(F.col("positive_value").isNull(), F.lit("invalid_positive"))
        .when(is_sentinel_code(code, rules), F.lit("sentinel_code"))
        .when(name.isNull() | (name == F.lit(""))
              | (F.length(F.col("fixed_name")) > rules.max_name_length), F.lit("invalid_name")))
    return parsed.withColumn("reason", reason).drop("_code_value")


def validate_types(records: DataFrame, date_key: str = "date_key") -> Column:
    """The first failing type check of a record (or null): date, code, counters."""
    return (F.when(parse_date_key(F.col(date_key)).isNull(), F.lit("invalid_date"))
            .when(strict_int("state_code").isNull(), F.lit("invalid_state_code"))
            .when(strict_int("cured").isNull(), F.lit("invalid_cured"))
            .when(strict_int("death").isNull(), F.lit("invalid_death"))
            .when(strict_int("positive").isNull(), F.lit("invalid_positive")))


#: Up to so many records, two bits for each (128 MB in all) are sent to every task.
MARKED_RECORDS = 1 << 29
#: How many records the bits of one row stand for, however many of them there are.
BUCKET_RECORDS = 1 << 15


def _numbered(records: DataFrame, rules: Rules, date_key: str, unused: Sequence[str]) -> DataFrame:
    """Records with what the row rules say, a hash of their content and a number of their own, stored."""
    hashed = records.withColumn("_row", F.xxhash64(*records.columns))
    return _session.stored(apply_row_rules(spread_thin_input(hashed, "_row"), rules, date_key).drop(*unused).withColumn(
        "_number", F.monotonically_increasing_id()), "ruled-records")


def _with_outcome(records: DataFrame, rules: Rules, order: Sequence[str], date_key: str = "date_key",
                  unused: Sequence[str] = ()) -> DataFrame:
    """Records, without ``unused`` columns, with what the row rules say, their ``outcome``, and
    ``_copied``: whether a clean record has duplicates.

    Only keys, ``order`` and numbers are shuffled to find the first valid record of each key.
    What is known of these then shrinks to two bits for each record's number; records look up
    their own bits and are not shuffled unless there are more than :data:`MARKED_RECORDS`.
    """
    ruled = _numbered(records, rules, date_key, unused)
    number = F.col("_number")
    # Stored, so that no task sorts records by key and by number at once.
    first = _session.stored(ruled.where("reason is null").groupBy("fixed_code", "date").agg(
        F.min(F.struct(*order, "_row", "_number")).alias("r"), F.count(F.lit(1)).alias("n")).select(
        "r._number", (F.col("n") > 1).alias("copied")), "winners")
    bit = F.bitmap_bit_position(number)
    kept = _session.stored(first.groupBy(F.bitmap_bucket_number(number).alias("_bucket")).agg(
        F.bitmap_construct_agg(bit).alias("_kept"),
        F.bitmap_construct_agg(F.when(F.col("copied"), bit)).alias("_shared")), "kept-records")
    if kept.count() * BUCKET_RECORDS <= MARKED_RECORDS:
        kept = F.broadcast(kept)

    def is_set(bits: str) -> Column:
        byte = F.conv(F.hex(F.substring(bits, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10)
        return F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1

    outcome = (F.when(F.col("reason").isNotNull(), F.col("reason")).when(is_set("_kept"), F.lit("clean"))
               .otherwise(F.lit("duplicate_key")))
    return ruled.join(kept, F.bitmap_bucket_number(number) == F.col("_bucket"), "left").select(
        *[c for c in ruled.columns if c not in ("reason", "_row", "_number")], outcome.alias("outcome"),
        is_set("_shared").alias("_copied"))


def classify(records: DataFrame, rules: Rules = NATIONAL,
             order: Sequence[str] = ("source_seq", "record_pos"),
             carry: Sequence[str] | None = ("record_id",), date_key: str = "date_key") -> DataFrame:
    """Give every record its outcome; one output row per input row.

    ``order`` lists the columns that say which record came first; ``carry``
    lists columns of the winning record to report next to its duplicates (as
    ``kept_<name>``, together with ``kept_<order column>``).  Adds ``outcome``,
    the parsed and corrected values of :data:`ROW_RULE_COLUMNS` (but
    ``reason``) and the ``kept_*`` columns (null for rows that never competed).
    With ``carry=None`` there are no ``kept_*`` columns, so no record is joined to
    its key's winner and every reader of the result scans the records once.

    The result does not depend on input order or partitioning:

    1. The row rules run once; their results are stored with a number for every row.
    2. The first valid record per key wins.  Ties on ``order`` are broken by a hash of
       the record's content, never by its position; of exact copies any one is taken,
       the others are ``duplicate_key``.  Winners are a partial aggregate over a few
       columns, so a record landed many times is reduced map-side.
    3. Only duplicates and the winners of their keys meet in a join.  All other records
       stay where they are.
    """
    marked = _with_outcome(records, rules, order, date_key)
    if carry is None:
        return marked.drop("_copied")
    fields = list(dict.fromkeys([*order, *carry]))
    clean, duplicate = (F.col("outcome") == F.lit(o) for o in ("clean", "duplicate_key"))
    others = marked.where(~duplicate).drop("_copied").select(
        "*", *[F.when(clean, F.col(c)).alias(f"kept_{c}") for c in fields])
    winners = marked.where(clean & F.col("_copied")).select(
        F.col("fixed_code").alias("_code"), F.col("date").alias("_date"), *[F.col(c).alias(f"kept_{c}") for c in fields])
    duplicates = marked.where(duplicate).join(
        winners, (F.col("fixed_code") == F.col("_code")) & (F.col("date") == F.col("_date")))
    return others.union(duplicates.select(*others.columns))


def outcome_columns(classified: DataFrame) -> DataFrame:
    """The per-record outcome table: fixed values only for clean rows."""
    clean = F.col("outcome") == F.lit("clean")
    return classified.select(
        "record_id", "source_seq", "record_pos", "outcome",
        F.when(clean, F.col("fixed_code")).alias("state_code"),
        F.when(clean, F.col("fixed_name")).alias("state"),
        F.when(clean, F.col("date")).alias("date"))


def clean_rows(classified: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The typed clean table: one row per corrected code and day (plus ``extra``)."""
    return classified.where(F.col("outcome") == F.lit("clean")).select(
        F.col("fixed_code").alias("state_code"), "date", F.col("fixed_name").alias("state"),
        F.col("cured_value").alias("cured"), F.col("death_value").alias("death"),
        F.col("positive_value").alias("positive"), *extra)


QUARANTINE_COLUMNS = ("record_id", "state_code", "state_name", "cured", "death", "positive",
                      "date_key", "source", "record_pos", "reason")

#: What the clean table and the quarantine need of classified records.
SINK_COLUMNS = ("outcome", *QUARANTINE_COLUMNS[:-1], *ROW_RULE_COLUMNS[:-1])


def rejected_rows(classified: DataFrame, columns: Sequence[str] = QUARANTINE_COLUMNS) -> DataFrame:
    """Every non-clean record with its original texts and the reject reason."""
    rejects = classified.where(F.col("outcome") != F.lit("clean")).withColumn(
        "reason", F.col("outcome"))
    return rejects.select(*columns)


def clean_and_rejected(records: DataFrame, rules: Rules = NATIONAL,
                       order: Sequence[str] = ("source_seq", "record_pos")) -> tuple[DataFrame, DataFrame]:
    """The clean table and the rejected records, as :func:`classify` decides."""
    used = {*QUARANTINE_COLUMNS, *order}
    marked = _with_outcome(records, rules, order, unused=[c for c in records.columns if c not in used])
    return clean_rows(marked), rejected_rows(marked)


def type_check_reasons(records: DataFrame) -> DataFrame:
    return records.select("record_id", "source_seq", "record_pos",
                          validate_types(records).alias("reason"))


def sentinel_records(records: DataFrame, rules: Rules = NATIONAL) -> DataFrame:
    """Type-valid records whose raw code is exactly a sentinel text."""
    ok = validate_types(records).isNull() & is_sentinel_code("state_code", rules)
    return records.where(ok).select("record_id", "source", "record_pos", "state_name")


def code_corrections(records: DataFrame, rules: Rules = NATIONAL) -> DataFrame:
    """Corrected codes of type-valid, non-sentinel records."""
    ok = validate_types(records).isNull() & ~is_sentinel_code("state_code", rules)
    return records.where(ok).select(
        "record_id", "source_seq", "record_pos", F.col("state_code").alias("raw_code"),
        fixed_code("state_code", "state_name", "date_key", rules).alias("fixed_code"),
        code_rule_applies("state_code", "state_name", "date_key", rules).alias("changed"))


def name_corrections(records: DataFrame, rules: Rules = NATIONAL) -> DataFrame:
    """Every distinct raw name, its corrected form and its number of records."""
    named = records.where(F.col("state_name").isNotNull() & (F.col("state_name") != ""))
    counted = named.groupBy(F.col("state_name").alias("raw_name")).agg(
        F.count(F.lit(1)).alias("records"))
    return counted.select("raw_name", fixed_name("raw_name", rules).alias("fixed_name"), "records")


def duplicate_pairs(classified: DataFrame) -> DataFrame:
    """Each duplicate record next to the record that kept its key."""
    dups = classified.where(F.col("outcome") == F.lit("duplicate_key"))
    return dups.select("record_id", "source_seq", "record_pos",
                       F.col("fixed_code").alias("state_code"), "date",
                       "kept_record_id", "kept_source_seq", "kept_record_pos")


def valid_rows(records: DataFrame, rules: Rules = NATIONAL,
               order: Sequence[str] = ("source_seq", "record_pos")) -> DataFrame:
    """Records that compete for their key, with ``place``: the smallest one of a key wins."""
    hashed = records.withColumn("_row", F.xxhash64(*records.columns))
    ruled = apply_row_rules(spread_thin_input(hashed, "_row"), rules).where(F.col("reason").isNull())
    return ruled.withColumn("place", F.struct(*order, "_row"))


def winners(records: DataFrame, columns: Sequence[str], rules: Rules = NATIONAL) -> DataFrame:
    """These columns of the first valid record of each key."""
    return valid_rows(records, rules).groupBy("fixed_code", "date").agg(
        F.min_by(F.struct(*columns), "place").alias("r")).select("r.*")


def key_conflicts(records: DataFrame, rules: Rules = NATIONAL) -> DataFrame:
    """Keys reported more than once with different counter values."""
    rows = valid_rows(records, rules)
    triple = F.struct("cured_value", "death_value", "positive_value")
    agg = rows.groupBy(F.col("fixed_code").alias("state_code"), "date").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct(triple).alias("versions"),
        F.min("positive_value").alias("min_positive"),
        F.max("positive_value").alias("max_positive"),
        F.min_by("positive_value", "place").alias("kept_positive"))
    return agg.where(F.col("versions") > 1)


def code_collisions(records: DataFrame, rules: Rules = NATIONAL) -> DataFrame:
    """Keys reached from two or more distinct raw code texts."""
    rows = valid_rows(records, rules).select(F.col("fixed_code").alias("code"), "date",
                                             F.col("state_code").alias("raw_code"))
    agg = rows.groupBy(F.col("code").alias("state_code"), "date").agg(
        F.sort_array(F.collect_set("raw_code")).alias("raw_codes"),
        F.count(F.lit(1)).alias("records"))
    return agg.where(F.size("raw_codes") >= 2)
