"""Recover quarantined notifications into the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from topupwatch.functions.money import cast_decimals_to_double
from topupwatch.operators.joins import lookup_join, prefilter_by_key_bitmap
from topupwatch.operators.records import POSITION_KEY, validate_records
from topupwatch.session import materialize, new_work_folder
from topupwatch.settings import CATCH_UP
from topupwatch.sources.replay import stored_log
from topupwatch.storage.schemas import QUARANTINE_SCHEMA
from topupwatch.storage.tables import ChangeId, Table
from topupwatch.streaming.intake import QuarantineSplitter


def resolve_province_codes(orphans: DataFrame, codes: DataFrame) -> DataFrame:
    """Return ``codes_found`` and, if unambiguous, ``province_code`` for orders in ``orphans``."""
    candidate_codes = prefilter_by_key_bitmap(codes, orphans, "request_id").distinct()
    return candidate_codes.groupBy("request_id").agg(
        expr("count(*) AS codes_found"),
        expr("if(count(*) = 1, min(province_code), NULL) AS province_code"),
    )


def recover_provinces(splitter: QuarantineSplitter) -> DataFrame:
    """Move notifications missing only a province from the splitter's quarantine to its fact table.

    The province code is backfilled from the same order's other records, provided they all agree.
    If a conflicting record arrives later, the notification is quarantined again. Returns all
    missing-province notifications seen so far, with ``codes_found``. The job is safe to interrupt,
    and rerunning it without new input is a no-op.
    """
    quarantine = splitter.quarantine
    facts = splitter.facts
    orphans = Table(splitter.spark, f"{splitter.folder}/orphans", QUARANTINE_SCHEMA)
    change_id = ChangeId("recovery", splitter.codes.version())
    is_missing_province = col("reason") == "NO_PROVINCE"
    pending = quarantine.read().filter(is_missing_province)
    orphans.append(pending.join(orphans.read(), POSITION_KEY, "anti"), change_id)

    parsed = (
        validate_records(orphans.read())
        .select(*facts.schema.names, "bad")
        .drop("province_code")
    )
    parsed = materialize(parsed, "orphans")
    codes = materialize(resolve_province_codes(parsed, splitter.codes.read()), "codes")
    enriched = lookup_join(parsed, codes, ["request_id"]).fillna({"codes_found": 0})
    if quarantine.holds(change_id):
        return enriched

    conflicts = enriched.filter("codes_found > 1")
    if (
        change_id.writer in facts.changes()
        and not facts.read().join(conflicts, POSITION_KEY).isEmpty()
    ):
        facts.replace(facts.read().join(conflicts, POSITION_KEY, "anti"))
    existing = prefilter_by_key_bitmap(facts.read(), parsed, "request_id")
    facts.append(
        enriched.filter("codes_found = 1").join(existing, POSITION_KEY, "anti"),
        change_id,
    )
    unrecovered = enriched.filter("codes_found != 1").select("bad.*")
    quarantine.replace(
        quarantine.read().filter(~is_missing_province).unionByName(unrecovered),
        change_id,
    )
    return enriched


def quarantine_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover quarantined notifications with a missing province and return the result for each.

    Catches up the quarantine stream first, then operates on its tables in ``output_dir``, so each
    log record is parsed once no matter how often this job runs.
    """
    splitter = QuarantineSplitter(
        spark, output_dir or new_work_folder(spark, "recovery"), CATCH_UP
    )
    results = recover_provinces(splitter.run(stored_log(spark, data_dir)))
    return cast_decimals_to_double(
        results.select(
            *POSITION_KEY, "codes_found", "province_code", "day", "success", "money"
        )
    )
