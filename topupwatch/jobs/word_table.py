"""Inserts and deletes on a relational table that has no primary key and allows duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from topupwatch.operators.joins import lookup_join
from topupwatch.session import materialize, new_work_folder
from topupwatch.sources.jdbc import JdbcTable
from topupwatch.sources.tables import SCHEMAS, read_table
from topupwatch.storage.tables import ChangeId, Table

# Routine maintenance inputs: the rows to append (counts as strings) and the word to delete.
MAINTENANCE_INSERT_ROWS = (("hadoop", "10"), ("php", "10"))
MAINTENANCE_DELETE_WORD = "hadoop"

JOURNAL_SCHEMA = f"{SCHEMAS['wordcount_changes']}, committed_as long, is_valid boolean, delivery long"

_DELIVERY_WATERMARK_KEY = "deliveries"
_IS_VALID_SQL = r"""
    CASE change_kind
        WHEN 'delete' THEN true
        WHEN 'insert' THEN count_text IS NULL
            OR (count_text RLIKE r'^[+-]?[0-9]+\z' AND try_cast(count_text AS int) IS NOT NULL)
        ELSE false
    END"""
# If a word's last delete is newly delivered, it removes all stored rows for that word, so inserts
# from earlier deliveries that follow it in commit order must be replayed.
_IS_RETAINED_SQL = """
    CASE WHEN turn IS NULL THEN deleted_in.is_new IS NOT TRUE
         WHEN deleted_in IS NULL THEN turn.is_new
         ELSE turn > deleted_in AND (turn.is_new OR deleted_in.is_new)
    END"""


class SplitTransactionError(RuntimeError):
    """Raised when new statements arrive for a transaction already applied or rolled back."""


def append_words(table: Table | JdbcTable, rows: Sequence[tuple[str, str]]) -> None:
    """Atomically append ``(word, count string)`` rows; any invalid count aborts the append."""
    structs = (struct(lit(word), lit(int(count))) for word, count in rows)
    new_rows = table.spark.range(1, numPartitions=1).select(inline(array(*structs)))
    table.append(new_rows.toDF("words", "word_count"))


def maintain_words(table: Table | JdbcTable) -> None:
    """Run the maintenance inserts, then the maintenance delete, on a file-based or JDBC table."""
    append_words(table, MAINTENANCE_INSERT_ROWS)
    table.delete_equal("words", MAINTENANCE_DELETE_WORD)


def apply_changes(
    table: Table, statements: DataFrame, journal: Table, rejects: Table
) -> None:
    """Apply a transaction backlog as if run serially, routing invalid transactions to ``rejects``.

    A transaction commits at its last statement. A row is retained unless its word is deleted after
    the row was inserted, so ordering only matters relative to each word's last delete.

    ``journal`` records every statement with its delivery number, and the other two tables track
    their last applied delivery as a watermark. A backlog can therefore be reapplied after it has
    grown, and late-arriving transactions still take effect in commit order.
    """
    _journal_new_statements(statements, journal)
    change = ChangeId(_DELIVERY_WATERMARK_KEY, journal.version())
    rejects.append(
        journal.read().filter(_is_unapplied(rejects) & ~col("is_valid")), change
    )
    if table.holds(change):
        return

    valid_df = (
        journal.read().filter("is_valid").withColumn("is_new", _is_unapplied(table))
    )
    valid_df = valid_df.withColumn(
        "turn", struct("committed_as", "change_id", "is_new")
    )
    last_deletes = (
        valid_df.filter("change_kind = 'delete' AND words IS NOT NULL")
        .groupBy("words")
        .agg(F.max("turn").alias("deleted_in"))
    )
    inserts = valid_df.filter("change_kind = 'insert'").selectExpr(
        "words", "try_cast(count_text AS int) AS word_count", "turn"
    )
    candidate_rows = table.read().unionByName(inserts, allowMissingColumns=True)
    candidate_rows = lookup_join(
        candidate_rows, materialize(last_deletes, "deletes"), ["words"]
    )
    table.replace(candidate_rows.filter(_IS_RETAINED_SQL), change)


def wordcount_maintenance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the word table, run the maintenance inserts and delete, and return the table.

    Rerunning with the same ``output_dir`` repeats the maintenance on the stored table.
    """
    table = _load(spark, data_dir, output_dir or new_work_folder(spark, "words"))
    maintain_words(table)
    return table.read()


def wordcount_apply_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the word table, apply the backlog of transactions to it, and return it."""
    output_dir = output_dir or new_work_folder(spark, "words")
    table = _load(spark, data_dir, output_dir)
    rejects = Table(spark, f"{output_dir}/rejects", SCHEMAS["wordcount_changes"])
    journal = Table(spark, f"{output_dir}/journal", JOURNAL_SCHEMA)
    apply_changes(
        table, read_table(spark, data_dir, "wordcount_changes"), journal, rejects
    )
    return table.read()


def _load(spark: SparkSession, data_dir: str, output_dir: str) -> Table:
    table = Table(spark, f"{output_dir}/wordcount", SCHEMAS["wordcount"])
    table.replace(read_table(spark, data_dir, "wordcount"), ChangeId("load"))
    return table


def _journal_new_statements(statements: DataFrame, journal: Table) -> None:
    """Append unseen statements to ``journal``, each with its transaction's validation result."""
    new_statements = statements.join(journal.read(), "change_id", "anti")
    transactions = new_statements.groupBy("txn_id").agg(
        F.max("change_id").alias("committed_as"),
        expr(f"bool_and({_IS_VALID_SQL}) AS is_valid"),
    )
    transactions = materialize(transactions, "transactions")
    if split_txn := transactions.join(journal.read(), "txn_id", "semi").first():
        raise SplitTransactionError(
            f"transaction {split_txn.txn_id} came in parts; nothing was applied"
        )
    if not transactions.isEmpty():
        entries = lookup_join(new_statements, transactions, ["txn_id"], "inner")
        journal.append(entries.withColumn("delivery", lit(journal.version() + 1)))


def _is_unapplied(table: Table) -> Column:
    return col("delivery") > table.changes().get(_DELIVERY_WATERMARK_KEY, 0)
