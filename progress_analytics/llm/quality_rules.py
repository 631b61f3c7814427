"""Quality rules per document and per host.

Each document is measured and held against a few rules.  Failures are then
counted by host (the site or feed a document came from).  A host with few
documents says little about itself, so its failure rate is shrunk towards the
rate of all hosts with a beta prior fitted to the hosts.  Documents of a host
whose shrunk rate stays too high are rejected along with the failing ones.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from progress_analytics.llm.batches import free_name, with_computed
from progress_analytics.plans.checkpoints import write_through

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
MEASURES = T.StructType(
    [
        T.StructField(name, T.LongType())
        for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
    ]
)


@dataclass(frozen=True)
class Rules:
    """Limits of the rules.

    The first two reject a document by themselves.  The other two only count
    as evidence against its host, since tables and code break them as well.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_host_rate: float = 0.5


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words inside windows of ``width`` words that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + width - max(end, start)
            end = start + width
    return covered


def measure(text: str | None) -> tuple[int, int, int, int, int, int]:
    """The fields of ``MEASURES`` for one text; a null text has no words."""
    text = text or ""
    words = text.encode().split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def with_measures(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` plus the measures of each text; measures replace columns of the same name."""

    def compute(texts: list[str | None]) -> dict[str, list]:
        return dict(zip(MEASURES.names, zip(*map(measure, texts), strict=True), strict=True))

    return with_computed(docs, [text], MEASURES, compute, keep)


def with_rule_verdicts(measured: DataFrame, rules: Rules) -> DataFrame:
    """Adds ``base_failed`` and ``rule_failed`` (any rule, the host-only ones included)."""
    base = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    noisy = (100 * F.col("n_symbols") > rules.max_symbol_percent * F.col("word_chars")) | (
        100 * F.col("n_dup_lines") > rules.max_dup_line_percent * F.col("n_lines")
    )
    return measured.withColumns({"base_failed": base, "rule_failed": base | noisy})


def host_verdicts(judged: DataFrame, host: str, rules: Rules) -> DataFrame:
    """One row per host: ``host_docs``, ``host_rate`` (shrunk) and ``host_failed``.

    The prior has the mean of the hosts' rates and, by the method of moments,
    their variance beyond what chance explains.  With one host, or hosts that
    do not differ, every host gets close to the common rate.
    """
    hosts = write_through(
        judged.groupBy(F.col(host).alias("host_key")).agg(
            F.count("*").alias("host_docs"), F.sum(F.col("rule_failed").cast("long")).alias("host_fails")
        )
    )
    rate = F.col("host_fails") / F.col("host_docs")
    total = hosts.agg(
        F.avg(rate).alias("mean"),
        F.var_samp(rate).alias("variance"),
        F.avg(1 / F.col("host_docs")).alias("inverse_size"),
    ).first()
    mean = total["mean"] or 0.0
    chance = mean * (1 - mean)
    between = max((total["variance"] or 0.0) - chance * (total["inverse_size"] or 0.0), 1e-6)
    strength = max(chance / between - 1, 1.0)
    shrunk = (F.col("host_fails") + mean * strength) / (F.col("host_docs") + strength)
    return hosts.select(
        "host_key",
        "host_docs",
        shrunk.alias("host_rate"),
        (shrunk > rules.max_host_rate).alias("host_failed"),
    )


def assess(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    keep: list[str] | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """``keep`` columns (all by default) with measures, verdicts and ``kept``.

    A null text has no words and fails.  Documents without a host form one host
    of their own.  Repeated rows are judged one by one.  Computed columns
    replace input columns of the same name; an empty table gives an empty one.
    """
    rules = rules or Rules()
    judged = with_rule_verdicts(with_measures(docs, text, [host]), rules)
    verdicts = host_verdicts(judged, host, rules)
    wanted = docs.columns if keep is None else keep
    made = {*MEASURES.names, "base_failed", "rule_failed", "host_key", "host_docs", "host_rate", "host_failed", "kept"}
    own_host = free_name("host_of_row", docs.columns)
    measured = with_measures(docs.withColumn(own_host, F.col(host)), text, [*(c for c in wanted if c not in made), own_host])
    rows = with_rule_verdicts(measured, rules)
    return (
        rows.join(verdicts, rows[own_host].eqNullSafe(verdicts["host_key"]), "left")
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
        .drop("host_key", own_host)
    )
