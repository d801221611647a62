"""Text quality rules per document, and a verdict on each host from its failure rate.

Everything is DataFrame expressions. A word is a run of characters other than space and
the controls 0x09 to 0x0D.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import stored

BLANKS = " \t\n\x0b\f\r"
BLANK_CLASS = r"[ \t-\r]"
POSITION_BITS = 28
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
OWN_FAILURE_ODDS = 500.0  # half of all junk fails the rules beyond the base ones, and under one in a thousand good documents


def repeat_positions(shared: Column, words: Column) -> Column:
    """Of the window starts in ``shared``, those whose three words start elsewhere too, in order."""
    windows = F.sort_array(F.transform(shared, lambda p: F.struct(
        F.get(words, p).alias("a"), F.get(words, p + 1).alias("b"), F.get(words, p + 2).alias("c"), p.alias("p"))))
    same = lambda x, y: (x["a"] == y["a"]) & (x["b"] == y["b"]) & (x["c"] == y["c"])
    # Binding the sorted array to a lambda variable keeps it from being sorted again per element.
    repeated = F.transform(F.array(windows), lambda w: F.filter(
        w, lambda x, i: F.coalesce(same(x, F.get(w, i + 1)), F.lit(False)) |
        F.coalesce(same(x, F.get(w, F.when(i > 0, i - 1))), F.lit(False))))[0]
    return F.sort_array(F.transform(repeated, lambda x: x["p"]))


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add the rule inputs of each whole ``text`` (null counts as empty), all longs.

    ``n_words``; ``word_chars``, the code points within words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words in runs of three words that occur twice or more in the text.
    Columns of these names are replaced.
    """
    docs = docs.drop(*COUNTS)
    text = F.coalesce("text", F.lit(""))
    inner = F.btrim(text, F.lit(BLANKS))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, BLANK_CLASS + "+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    docs = docs.withColumns({"_words": words, "_lines": lines})
    # Sorting 36 hash bits with the position below them brings equal windows together.
    position = F.lit((1 << POSITION_BITS) - 1)
    starts = F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0)))
    hashed = F.transform(starts, lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).bitwiseAND(
        F.lit(-1 << POSITION_BITS)).bitwiseOR(i.cast("long")))
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_slots": F.sort_array(hashed)})
    high = lambda slot: F.shiftright(slot, POSITION_BITS)
    before = F.when(F.size("_slots") > 0, F.concat(F.array(F.lit(None).cast("long")), F.slice("_slots", 1, F.greatest(
        F.size("_slots") - 1, F.lit(0))))).otherwise(F.array().cast("array<long>"))
    # A slot is kept, with the one before it, where both have the same hash bits.
    pairs = F.filter(F.zip_with("_slots", before, lambda s, b: F.when(high(s) == high(b), F.array(s, b))), lambda p: p.isNotNull())
    docs = docs.withColumn("_shared", F.transform(F.array_distinct(F.flatten(pairs)), lambda s: s.bitwiseAND(position).cast("int")))
    docs = docs.withColumn("_repeats", F.when(F.size("_shared") > 0, repeat_positions(F.col("_shared"), F.col("_words"))))
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(-3).alias("last"))
    covered = F.aggregate("_repeats", start, lambda acc, p: F.struct(
        (acc["total"] + F.least(F.lit(3), p - acc["last"])).alias("total"), p.alias("last")))["total"]
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop(
        "_words", "_lines", "_slots", "_shared", "_repeats")


def fit_prior(hosts: DataFrame) -> tuple[float, float]:
    """Mean and strength, in documents, of the beta prior of failure rates, from ``_n`` and ``_failed`` per host.

    Hosts weigh as their documents do, and only the spread beyond what chance gives rates of so
    many documents counts. Hosts that differ by chance alone all get nearly the mean.
    """
    n, failed = F.col("_n").cast("double"), F.col("_failed").cast("double")
    total = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(n * n).alias("squares"),
                      F.sum(failed).alias("failed"), F.sum(failed * failed / n).alias("between")).first()
    if not total["hosts"]:
        return 0.5, 1.0
    mean = min(max(total["failed"] / total["n"], 1e-6), 1 - 1e-6)
    between = (total["between"] - total["failed"] ** 2 / total["n"]) / (mean * (1 - mean))
    chance = total["hosts"] - 1
    room = total["n"] - total["squares"] / total["n"] - chance
    share = (between - chance) / room if room > 1e-9 else 0.0
    return mean, 1 / min(max(share, 1e-6), 0.5) - 1


def judge_hosts(counted: DataFrame, host: str = "source", reject_rate: float = 0.8,
                own_odds: float = OWN_FAILURE_ODDS) -> DataFrame:
    """Add ``base_failed``, ``rule_failed``, ``host_failure_rate`` and ``kept`` to counted documents.

    ``base_failed``: under 50 words, or over half of the words in repeated runs.
    ``rule_failed``: that, or over one symbol in three words, or over one repeated line
    in thirty words. A host's failure rate is shrunk towards that of all hosts by a beta prior
    fitted to their rates, so a host with few documents is not judged by chance. That rate is
    the chance that a document is junk; failing a rule multiplies its odds by
    ``own_odds``. A document is kept unless it fails the base rules or its chance reaches
    ``reject_rate``. So one that fails another rule stays only where hardly any document fails.
    A null host is a host of its own. Columns named like the results are replaced.
    """
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    more = (3 * F.col("n_symbols") > F.col("n_words")) | (30 * F.col("n_dup_lines") > F.col("n_words"))
    rows = stored(counted.drop("host_failure_rate", "kept").withColumn("base_failed", base).withColumn("rule_failed", base | more))
    hosts = stored(rows.groupBy(F.col(host).alias("_host")).agg(
        F.count("*").alias("_n"), F.count_if("rule_failed").alias("_failed")))
    mean, strength = fit_prior(hosts)
    shrunk = (F.col("_failed") + mean * strength) / (F.col("_n") + strength)
    hosts = hosts.select("_host", shrunk.alias("host_failure_rate"))
    rate = F.col("host_failure_rate")
    junk = F.when(F.col("rule_failed"), own_odds * rate / (own_odds * rate + 1 - rate)).otherwise(rate)
    return rows.join(hosts, F.col(host).eqNullSafe(F.col("_host"))).drop("_host").withColumn(
        "kept", ~F.col("base_failed") & (junk < reject_rate))
