"""Symbol search for every logged query at once.

A query matches a stock by exact ticker (100), ticker prefix (85), cleaned
name prefix (70) or cleaned name substring (50). Queries with fewer than
eight such hits are filled with the most similar company names by
token-set similarity, and each query keeps its top eight stocks.

No step lists every pair of query and stock: tiered matching joins queries to
ticker prefixes and to the 1-3 character grams of names (then checks the
substring), and the similarity fill joins blocks of
short-of-hits queries to blocks of names, scoring a query against a whole
block of names at once.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.exprs import SQL_STRIP, strip
from marketframe.operators.regime import market_of

# Corporate suffix words removed (as whole words) from names before matching.
NAME_SUFFIX_WORDS = ["limited", "ltd", "inc", "incorporated", "corporation", "corp", "plc", "llc", "group",
                     "holdings", "co"]
SUFFIX_PATTERN = (
    r"(?iu)(?<![\p{L}\p{N}_])(?:" + "|".join(NAME_SUFFIX_WORDS) + r")(?![\p{L}\p{N}_])\.?"
)

# Tier scores of the direct matches.
EXACT_TICKER, TICKER_PREFIX, NAME_PREFIX, NAME_SUBSTRING = 100, 85, 70, 50
FUZZY_CUTOFF = 45.0
FUZZY_RANK_CAP = 40
MAX_RESULTS = 8
GRAM = 3
NAMES_PER_BLOCK = 4096
QUERY_BLOCKS = 256
FEW_NAMES = 16  # so few are compared faster one by one


def load_universe(listings: DataFrame) -> DataFrame:
    """Searchable stocks: rows whose trimmed ticker and name are both non-empty."""
    u = listings.selectExpr(
        "seq", f"{SQL_STRIP.format('ticker')} AS ticker", f"{SQL_STRIP.format('name')} AS name",
        f"coalesce({SQL_STRIP.format('exchange')}, '') AS exchange")
    u = u.filter("ticker IS NOT NULL AND ticker <> '' AND name IS NOT NULL AND name <> ''")
    return u.selectExpr("*", "lower(ticker) AS ticker_lower")


def distinct_tickers(listings: DataFrame) -> DataFrame:
    """Each distinct trimmed ticker once, with the smallest seq it appears at."""
    rows = listings.selectExpr(f"{SQL_STRIP.format('ticker')} AS ticker", "seq").filter(
        "ticker IS NOT NULL AND ticker <> ''")
    return rows.groupBy("ticker").agg(F.expr("min(seq) AS first_seq"))


# Market and currency of a ticker, by its exchange suffix.
INDIAN = "(upper(ticker) LIKE '%.NS' OR upper(ticker) LIKE '%.BO')"
MARKET = f"CASE WHEN {INDIAN} THEN 'india' ELSE 'us' END"
CURRENCY = f"CASE WHEN {INDIAN} THEN '₹' ELSE '$' END"


def market_tag(universe: DataFrame) -> DataFrame:
    """Market and currency from the upper-cased ticker's exchange suffix."""
    return universe.selectExpr(
        "seq", "upper(ticker) AS ticker", f"{MARKET} AS market", f"{CURRENCY} AS currency")


def sql_clean_name(name: str) -> str:
    """SQL text: remove corporate suffix words anywhere, then trim and lower-case."""
    pattern = SUFFIX_PATTERN.replace("\\", "\\\\")
    removed = f"regexp_replace({name}, '{pattern}', '')"
    return f"lower({SQL_STRIP.format(removed)})"


def clean_name(name: Column) -> Column:
    """Remove corporate suffix words anywhere, then trim and lower-case."""
    return F.lower(strip(F.regexp_replace(name, SUFFIX_PATTERN, "")))


def clean_names(universe: DataFrame) -> DataFrame:
    return universe.selectExpr("seq", "ticker", f"{sql_clean_name('name')} AS clean_name")


def search_queries(search_log: DataFrame) -> DataFrame:
    """Distinct logged query texts with their normalized form; empty ones dropped."""
    q = search_log.select("q").filter("q IS NOT NULL").distinct()
    return q.selectExpr("q", f"lower({SQL_STRIP.format('q')}) AS qn").filter("qn <> ''")


PREFIXES = "transform(sequence(1, greatest(length({0}), 1)), k -> substring({0}, 1, k))"
GRAMS = (f"array_distinct(flatten(transform(sequence(1, greatest(length({{0}}), 1)), "
         f"i -> transform(sequence(1, least({GRAM}, length({{0}}) - i + 1)), k -> substring({{0}}, i, k)))))")


def tiered_match(queries: DataFrame, universe: DataFrame) -> DataFrame:
    """Direct matches of every query: (q, seq, ticker, score), first true tier wins.

    ``universe`` carries ``seq, ticker, ticker_lower, clean_name``.
    """
    u = universe.select("seq", "ticker", "ticker_lower", "clean_name")
    by_prefix = u.selectExpr("seq", f"explode({PREFIXES.format('ticker_lower')}) AS _key")
    by_gram = u.filter("length(clean_name) > 0").selectExpr("seq", f"explode({GRAMS.format('clean_name')}) AS _key")
    q = queries.select("q", "qn")
    hits_prefix = q.join(by_prefix, q["qn"] == by_prefix["_key"]).select("q", "qn", "seq")
    qg = q.selectExpr("q", "qn", f"substring(qn, 1, {GRAM}) AS _key")
    hits_gram = qg.join(by_gram, "_key").select("q", "qn", "seq")
    pairs = hits_prefix.unionByName(hits_gram).join(u, "seq")
    score = (f"CAST(CASE WHEN ticker_lower = qn THEN {EXACT_TICKER} "
             f"WHEN startswith(ticker_lower, qn) THEN {TICKER_PREFIX} "
             f"WHEN startswith(clean_name, qn) THEN {NAME_PREFIX} "
             f"WHEN contains(clean_name, qn) THEN {NAME_SUBSTRING} END AS INT)")
    scored = pairs.selectExpr("q", "seq", "ticker", f"{score} AS score").filter("score IS NOT NULL")
    return scored.dropDuplicates(["q", "seq"])


# --- token-set similarity -------------------------------------------------

def lcs_length(a: str, b: str) -> int:
    """Length of the longest common character subsequence (bit-parallel)."""
    if not a or not b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    masks: dict[str, int] = {}
    for i, ch in enumerate(b):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(b)) - 1
    v = full
    for ch in a:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(b) - bin(v).count("1")


def _ratio(x: str, y: str) -> float:
    total = len(x) + len(y)
    return 0.0 if total == 0 else 200.0 * lcs_length(x, y) / total


def _join(x: str, y: str) -> str:
    return f"{x} {y}" if x and y else x + y


def token_set_similarity(s1: str, s2: str) -> float:
    """Similarity in [0, 100] of two strings as sets of white-space tokens."""
    t1, t2 = set(s1.split()), set(s2.split())
    if not t1 or not t2:
        return 0.0
    inter = t1 & t2
    if inter and (t1 <= t2 or t2 <= t1):
        return 100.0
    i = " ".join(sorted(inter))
    a = " ".join(sorted(t1 - t2))
    b = " ".join(sorted(t2 - t1))
    ia, ib = _join(i, a), _join(i, b)
    return max(_ratio(ia, ib), _ratio(i, ia), _ratio(i, ib))


def _matched(places: Iterable[np.ndarray], names: int) -> np.ndarray:
    """Longest common subsequence of a text and many names: ``places`` has each character's bits in every name."""
    v = np.full(names, ~np.uint64(0))
    u, w = np.empty_like(v), np.empty_like(v)
    for at in places:
        np.bitwise_and(v, at, out=u)
        np.subtract(v, u, out=w)
        v += u
        v |= w
    return np.bitwise_count(~v).astype(np.int64)


class NameBlock:
    """Names prepared so that a query is compared with all of them at once.

    Each name's distinct tokens, sorted and joined, take one bit per character,
    in one word per name. Names that don't fit a word are compared one by one.
    """

    def __init__(self, seqs, tickers, names):
        self.seqs, self.names = np.asarray(seqs), names
        self.tickers: dict[str, list[int]] = {}
        self.long, self.masks, lengths, spans = [], {}, [], {}
        for i, (ticker, name) in enumerate(zip(tickers, names)):
            self.tickers.setdefault(ticker, []).append(i)
            tokens = sorted(set(name.split()))
            joined = " ".join(tokens)
            lengths.append(len(joined))
            if len(joined) > 64:
                self.long.append(i)
                continue
            start = 0
            for t in tokens:  # a token's span takes in the space after it
                end = min(start + len(t) + 1, len(joined))
                spans.setdefault(t, []).append((i, (1 << end) - (1 << start)))
                start = end
            bits: dict[str, int] = {}
            for j, ch in enumerate(joined):
                bits[ch] = bits.get(ch, 0) | (1 << j)
            for ch, word in bits.items():
                if ch not in self.masks:
                    self.masks[ch] = np.zeros(len(names), dtype=np.uint64)
                self.masks[ch][i] = word
        self.lengths = np.array(lengths)
        self.whole = np.array([(1 << min(n, 64)) - 1 for n in lengths], dtype=np.uint64)
        self.spans = {t: (np.array([i for i, _ in s]), np.array([word for _, word in s], dtype=np.uint64)) for t, s in spans.items()}

    def similarities(self, qn: str) -> np.ndarray:
        """``token_set_similarity`` of the query and every name."""
        tokens = sorted(set(qn.split()))
        if not tokens:
            return np.zeros(len(self.names))
        joined = " ".join(tokens)
        sims = 200.0 * _matched((self.masks[ch] for ch in joined if ch in self.masks), len(self.names)) / (len(joined) + self.lengths)
        known = [t for t in tokens if t in self.spans]
        if known:
            self._compare_rests(tokens, known, sims)
        for i in self.long:
            sims[i] = token_set_similarity(qn, self.names[i])
        return sims

    def _compare_rests(self, tokens: list[str], known: list[str], sims: np.ndarray) -> None:
        """Score the names that share tokens with the query, those with the same shared tokens at once.

        Shared tokens lead both texts, so only the rests are left to compare.
        """
        cut, group = np.zeros(len(sims), dtype=np.uint64), np.zeros(len(sims), dtype=np.int64)
        for t in known:
            rows, spans = self.spans[t]
            cut[rows] |= spans
            held = np.zeros(len(sims), dtype=np.int64)
            held[rows] = 1
            group = np.unique(2 * group + held, return_inverse=True)[1] if len(known) > 1 else held
        rows = np.flatnonzero(cut)
        for g in np.unique(group[rows]):
            some = rows[group[rows] == g]
            if len(some) < FEW_NAMES:
                for i in some:
                    sims[i] = token_set_similarity(" ".join(tokens), self.names[i])
                continue
            names_tokens = set(self.names[some[0]].split())
            shared, rest = (" ".join(t for t in tokens if (t in names_tokens) == both) for both in (True, False))
            left = self.whole[some] & ~cut[some]
            # Where the last token is shared, the space before it goes as well.
            top = left.copy()
            for k in (1, 2, 4, 8, 16, 32):
                top |= top >> np.uint64(k)
            left = np.where(cut[some] > left, left & (top >> np.uint64(1)), left)
            n, query_length, name_lengths = len(shared), len(shared) + 1 + len(rest), len(shared) + 1 + np.bitwise_count(left).astype(np.int64)
            matched = _matched((self.masks[ch][some] & left for ch in rest if ch in self.masks), len(some))
            both = 200.0 * (n + 1 + matched) / (query_length + name_lengths)
            part = np.maximum(200.0 * n / (n + query_length), 200.0 * n / (n + name_lengths))
            sims[some] = np.where(left == 0, 100.0, np.maximum(both, part)) if rest else 100.0

    def best(self, qn: str, without, n: int, cutoff: float) -> tuple[np.ndarray, np.ndarray]:
        """``seq`` and similarity of the ``n`` best names from ``cutoff`` on, leaving out some tickers."""
        sims = self.similarities(qn)
        for t in without:
            sims[self.tickers.get(t, [])] = -1.0
        if n < len(sims):
            cutoff = max(cutoff, np.partition(sims, -n)[-n])
        keep = np.flatnonzero(sims >= cutoff)
        keep = keep[np.lexsort((self.seqs[keep], -sims[keep]))[:n]]
        return self.seqs[keep], sims[keep]


def fuzzy_match(queries: DataFrame, universe: DataFrame, tiered: DataFrame,
                max_results: int = MAX_RESULTS, cutoff: float = FUZZY_CUTOFF) -> DataFrame:
    """Similarity fill for queries with fewer than ``max_results`` direct hits.

    Every such query text is compared with every name, as the cut-off admits
    names that share no token with it. Blocks of texts meet blocks of names,
    and only a text's best names of each block leave the task.
    """
    hits = tiered.groupBy("q").agg(F.count(F.lit(1)).alias("_h"), F.collect_set(F.lower("ticker")).alias("_hits"))
    short = queries.join(hits, "q", "left").selectExpr("qn", "coalesce(_h, 0) AS _h", "coalesce(_hits, array()) AS _hits")
    short = short.filter(F.col("_h") < max_results).dropDuplicates(["qn"])
    texts = short.groupBy(F.expr(f"pmod(xxhash64(qn), {QUERY_BLOCKS})")).agg(F.collect_list(F.struct("qn", "_h", "_hits")).alias("t"))
    texts = texts.selectExpr("t.qn AS qn", "t._h AS h", "t._hits AS hits").repartition(
        min(QUERY_BLOCKS, 4 * queries.sparkSession.sparkContext.defaultParallelism))
    u = universe.filter(F.length("clean_name") > 0)
    blocks = 1 + u.count() // NAMES_PER_BLOCK
    names = u.groupBy(F.expr(f"pmod(xxhash64(seq), {blocks})")).agg(F.collect_list(F.struct("seq", "ticker_lower", "clean_name")).alias("n"))
    names = names.selectExpr("n.seq AS seqs", "n.ticker_lower AS tickers", "n.clean_name AS names")

    def compare(batches):
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                block, found = NameBlock(r.seqs, r.tickers, r.names), []
                for qn, h, without in zip(r.qn, r.h, r.hits):
                    found += [(qn, h, *name) for name in zip(*block.best(qn, without, max_results - h, cutoff))]
                yield pd.DataFrame(found, columns=["qn", "_h", "seq", "sim"])

    scored = texts.crossJoin(names).mapInPandas(compare, "qn string, _h bigint, seq bigint, sim double")
    w = Window.partitionBy("qn").orderBy(F.col("sim").desc(), F.col("seq").asc())
    top = scored.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= max_results - F.col("_h"))
    return top.join(queries.select("q", "qn"), "qn").join(universe.select("seq", "ticker"), "seq").select(
        "q", "seq", "ticker", "sim",
        F.least(F.floor(F.col("sim") / 3), F.lit(FUZZY_RANK_CAP)).cast("int").alias("rank_score"),
    )


def symbol_search(tiered: DataFrame, fuzzy: DataFrame, universe: DataFrame, k: int = MAX_RESULTS) -> DataFrame:
    """Each query's top ``k`` stocks from both match kinds, one row per ticker."""
    rows = tiered.select("q", "seq", "ticker", "score", F.lit(None).cast("double").alias("sim")).unionByName(
        fuzzy.select("q", "seq", "ticker", F.col("rank_score").alias("score"), "sim")
    )
    rows = rows.repartition("q")
    order = [F.col("score").desc(), F.col("sim").desc_nulls_last(), F.col("seq").asc()]
    w_t = Window.partitionBy("q", "ticker").orderBy(*order)
    firsts = rows.withColumn("_f", F.row_number().over(w_t)).filter(F.col("_f") == 1)
    w_q = Window.partitionBy("q").orderBy(*order)
    top = firsts.withColumn("rank", F.row_number().over(w_q)).filter(F.col("rank") <= k)
    u = universe.select("seq", "name", "exchange")
    return top.join(u, "seq").select("q", F.col("rank").cast("int"), "ticker", "name", "exchange")


def recent_searches(search_log: DataFrame, n: int = 5) -> DataFrame:
    """Each user's ``n`` most recently picked distinct tickers, newest first.

    A redelivered event repeats its timestamp, so the latest-time aggregate
    is unaffected by copies and needs no separate de-duplication shuffle.
    """
    picked = search_log.filter(F.col("ticker").isNotNull())
    last = picked.groupBy("user_id", "ticker").agg(F.max("ts").alias("last_ts"))
    return top_recent(last, n)


def top_recent(last: DataFrame, n: int = 5) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(F.col("last_ts").desc(), F.col("ticker").asc())
    ranked = last.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("user_id", F.col("rank").cast("int"), "ticker", "last_ts")


def search_quality(search_log: DataFrame, results: DataFrame) -> DataFrame:
    """How often, and how high, the answers to each query list the stock that users picked.

    ``results`` holds ``query`` (trimmed, in lower case), ``ticker`` and ``rank``.
    Events are folded by query and picked ticker before they meet the results.
    """
    events = search_log.select("event_id", "q", "ticker").distinct()
    events = events.selectExpr(f"lower({SQL_STRIP.format('q')}) AS query", "ticker").filter("query <> ''")
    picked = events.groupBy("query", "ticker").agg(F.count(F.lit(1)).alias("n"))
    listed = results.selectExpr("query", "ticker", "0L AS n", "rank")
    each = picked.withColumn("rank", F.lit(None).cast("int")).unionByName(listed).groupBy("query", "ticker").agg(
        F.sum("n").alias("n"), F.max("rank").alias("rank"))
    per_query = each.groupBy("query").agg(
        F.sum("n").alias("searches"), F.expr("coalesce(sum(n) FILTER (WHERE ticker IS NOT NULL), 0) AS picks"),
        F.count("rank").cast("int").alias("results"), F.expr("coalesce(sum(n) FILTER (WHERE rank IS NOT NULL), 0) AS found"),
        F.expr("coalesce(sum(n / rank), 0) AS _gain"))
    return per_query.filter("searches > 0").selectExpr(
        "query", "searches", "picks", "results", "found", "CASE WHEN picks > 0 THEN _gain / picks END AS mrr")
