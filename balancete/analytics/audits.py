"""Accounting checks for rollups, balance continuity, restatements, outliers and missing filings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.analytics.measures import (
    account_category,
    filter_with_description_and_date,
    movement,
    statement_quarter,
)
from balancete.functions.dates import in_years, quarter_from_number, quarter_number
from balancete.functions.numbers import TOTAL_TYPE
from balancete.operators.aggregates import count_by, last_per_group, sum_by
from balancete.operators.joins import lookup_join
from balancete.operators.partitioning import spread
from balancete.schemas import ACCOUNT_ID, FILING_ID, LEDGER_VALUES
from balancete.scratch import materialize

# Sampling splits a row's duplicates into chunks of this size to distribute them across tasks.
_COPIES_PER_PORTION = 100_000


def find_balance_discontinuities(balances: DataFrame) -> DataFrame:
    """Find accounts whose opening balance differs from the previous quarter's closing balance.

    Only quarters within the same year are compared, since accounts may reset each January.
    """
    account_year_window = Window.partitionBy(
        "reg_ans", "cd_conta", F.year("quarter_start")
    )
    prev_quarter_window = account_year_window.orderBy(
        F.quarter("quarter_start")
    ).rangeBetween(-1, -1)
    return (
        balances.select(
            *ACCOUNT_ID,
            F.col("vl_saldo_inicial").alias("opening"),
            F.max("vl_saldo_final").over(prev_quarter_window).alias("previous_closing"),
        )
        .withColumn(
            "difference",
            (F.col("opening") - F.col("previous_closing")).cast(TOTAL_TYPE),
        )
        .filter(F.col("difference") != 0)
    )


def compute_account_rollups(balances: DataFrame) -> DataFrame:
    """Compare each parent account's closing balance with the sum of its direct children.

    An account's parent is the longest proper prefix of its code that exists in the same filing.
    Only code lengths present in the data are tried. Siblings, which share a prefix of the next
    shorter length, are pre-aggregated before the parent lookup.
    """
    closing = F.col("vl_saldo_final").alias("reported")
    accounts = materialize(balances.select(*ACCOUNT_ID, closing), "accounts")
    lengths = accounts.agg(F.sort_array(F.collect_set(F.length("cd_conta")))).first()[0]
    lengths = F.lit(lengths).cast("array<int>")

    n_shorter = (F.array_position(lengths, F.length("cd_conta")) - 1).cast("int")
    prefix = F.left("cd_conta", F.get(lengths, F.col("n_shorter") - 1)).alias("stem")
    siblings = sum_by(
        accounts.withColumn("n_shorter", n_shorter).filter(F.col("n_shorter") > 0),
        [*FILING_ID, prefix, "n_shorter"],
        n_children=F.lit(1),
        children_total="reported",
    )
    exploded = siblings.withColumn(
        "depth", F.explode(F.slice(lengths, 1, F.col("n_shorter")))
    )
    candidates = exploded.withColumn("cd_conta", F.left("stem", F.col("depth")))
    ancestors = lookup_join(candidates, accounts, ACCOUNT_ID)
    parents = last_per_group(ancestors, [*FILING_ID, "stem"], ["depth"])
    totals = sum_by(
        parents,
        [*ACCOUNT_ID, "reported"],
        n_children="n_children",
        children_total="children_total",
    )
    return totals.withColumn("difference", F.col("reported") - F.col("children_total"))


def find_rollup_mismatches(balances: DataFrame) -> DataFrame:
    """Filter `compute_account_rollups` to mismatches, which suggest missing or incorrect rows."""
    return compute_account_rollups(balances).filter(F.col("difference") != 0)


def diff_restatements(ledger: DataFrame, balances: DataFrame) -> DataFrame:
    """Return the category totals that incoming balances add, remove or change in the ledger.

    Only filings (one per insurer and quarter) present on both sides are compared.
    """
    closing = F.col("vl_saldo_final")
    old = F.col("old_total")
    new = F.col("new_total")
    existing = filter_with_description_and_date(ledger).select(
        "reg_ans", statement_quarter(), account_category(), closing.alias("old_total")
    )
    incoming = balances.filter(F.col("descricao").isNotNull()).select(
        *FILING_ID, account_category(), closing.alias("new_total")
    )
    combined = existing.unionByName(incoming, allowMissingColumns=True)
    totals = sum_by(combined, [*FILING_ID, "category"], old_total=old, new_total=new)
    totals = materialize(totals, "category-totals")

    shared_filings = (
        totals.groupBy(*FILING_ID)
        .agg(((F.count(old) > 0) & (F.count(new) > 0)).alias("is_shared"))
        .filter("is_shared")
        .select(*FILING_ID)
    )
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changes = totals.filter(~old.eqNullSafe(new)).withColumn("change_kind", change_kind)
    return lookup_join(
        changes, materialize(shared_filings, "filings"), FILING_ID, "left_semi"
    )


def find_missing_filings(
    ledger: DataFrame, registry: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Find each registered insurer's gaps (consecutive quarters with no rows) within ``years``."""
    lower_bound = years[0] * 4 - 1
    upper_bound = (years[-1] + 1) * 4
    filed_quarters = (
        ledger.filter(in_years(F.col("data_ref"), years))
        .select(
            F.col("reg_ans").alias("registro_ans"),
            quarter_number(F.col("data_ref")).alias("quarter"),
        )
        .distinct()
        .join(registry, "registro_ans", "left_semi")
    )
    # Add a sentinel quarter just outside each end of the period, so every gap is between two rows.
    sentinels = registry.select(
        "registro_ans", F.explode(F.lit([lower_bound, upper_bound])).alias("quarter")
    )
    next_quarter = F.lead("quarter").over(
        Window.partitionBy("registro_ans").orderBy("quarter")
    )
    return (
        filed_quarters.unionByName(sentinels)
        .withColumn("next_mark", next_quarter)
        .select(
            "registro_ans",
            quarter_from_number(F.col("quarter") + 1).alias("first_quarter"),
            quarter_from_number(F.col("next_mark") - 1).alias("last_quarter"),
            (F.col("next_mark") - F.col("quarter") - 1).alias("n_quarters"),
        )
        .filter(F.col("n_quarters") > 0)
    )


def flag_movement_outliers(
    ledger: DataFrame, min_quarters: int = 6, factor: int = 10
) -> DataFrame:
    """Flag quarterly movements over ``factor`` median absolute deviations (MAD) from the median.

    ``usual`` is the median movement per insurer and category, and ``spread`` is the MAD. They are
    scaled by 2 and 4 respectively, which avoids division and keeps the comparison exact.
    """
    keys = ["reg_ans", account_category(), statement_quarter()]
    movements = sum_by(
        filter_with_description_and_date(ledger), keys, movement=movement()
    )

    # Each group has at most one row per calendar quarter, so it is safe to collect into an array.
    quarters = F.sort_array(F.collect_list(F.struct("movement", "quarter_start")))
    amounts = F.col("quarters.movement")

    def twice_abs_deviation(amount: Column) -> Column:
        return F.abs(amount * 2 - F.col("usual_twice"))

    outliers = F.filter(
        "quarters",
        lambda quarter: (F.col("spread_fourfold") > 0)
        & (
            twice_abs_deviation(quarter["movement"]) * 2
            > F.col("spread_fourfold") * factor
        ),
    )
    return (
        movements.groupBy("reg_ans", "category")
        .agg(quarters.alias("quarters"), F.count("*").alias("n_quarters"))
        .filter(F.col("n_quarters") >= min_quarters)
        .withColumn("usual_twice", _twice_median(amounts))
        .withColumn(
            "distances", F.sort_array(F.transform(amounts, twice_abs_deviation))
        )
        .withColumn("spread_fourfold", _twice_median(F.col("distances")))
        .select("*", F.inline(outliers))
        .select(
            *movements.columns,
            (F.col("usual_twice").cast("double") / 2).alias("usual"),
            (F.col("spread_fourfold").cast("double") / 4).alias("spread"),
        )
    )


def _twice_median(sorted_values: Column) -> Column:
    """Return twice the median: the sum of the middle two values, or the middle one doubled."""
    size = F.size(sorted_values)
    return (
        sorted_values[F.shiftright(size - 1, 1)] + sorted_values[F.shiftright(size, 1)]
    )


def sample_for_audit(
    ledger: DataFrame, seed: int, certainty_threshold: float = 1e8
) -> DataFrame:
    """Sample ledger rows with probability proportional to the absolute closing balance.

    The probability (``chance``) reaches 1 at ``certainty_threshold``. Sampling hashes the seed, the
    row and its duplicate index, so it is deterministic for a given seed regardless of row order,
    and duplicate rows are sampled independently.
    """
    probability = F.least(
        F.abs("vl_saldo_final").cast("double") / certainty_threshold, F.lit(1.0)
    )
    n_copies = F.col("n_copies")
    first_copy = F.col("first_copy")

    def is_sampled(copy_no: Column) -> Column:
        row_hash = F.xxhash64(F.lit(seed), copy_no.cast("bigint"), *LEDGER_VALUES)
        return F.shiftrightunsigned(row_hash, 11) / float(2**53) < probability

    chunk_starts = F.sequence(F.lit(1), n_copies, F.lit(_COPIES_PER_PORTION))
    copy_numbers = F.sequence(
        first_copy, F.least(n_copies, first_copy + (_COPIES_PER_PORTION - 1))
    )
    row_counts = count_by(ledger, LEDGER_VALUES, "n_copies")
    candidates = row_counts.filter((n_copies > 1) | is_sampled(F.lit(1)))
    chunks = candidates.withColumn("first_copy", F.explode(chunk_starts))
    return (
        spread(chunks, "first_copy", *LEDGER_VALUES)
        .withColumn("copy_no", F.explode(copy_numbers))
        .filter(is_sampled(F.col("copy_no")))
        .select(*LEDGER_VALUES, probability.alias("chance"))
    )
