"""How far the vocabulary of each source lies from that of other sources of its language.

Terms are runs of letters, with every character beyond ASCII taken as a letter.
While they are counted, only 64-bit digests of them are shuffled. Once it is
known which digests occur in enough documents, their least and greatest strings
are gathered. Where these differ, several terms share a digest, and that digest
is counted anew by string. Text is joined back for the terms that are reported.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.batches import slices, stored

LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 0 for b in bytes(range(256)).lower()], "u1")
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], "u8")
BYTES = np.array([(1 << 8 * i) - 1 for i in range(9)], "u8")  # masks of the first bytes
TERMS = "lang string, source string, digest long, uses long, docs long, term string"
SCALE, EXTRA = 1_000_000_000, 5


def find_terms(texts: list[bytes]) -> tuple[pa.BinaryArray, np.ndarray]:
    """The terms of all texts in order, with ASCII letters lower-cased, and the text that each is in."""
    data = LETTERS[np.frombuffer(b"\0".join([b"", *texts, b""]), "u1")]
    edges = np.flatnonzero(np.diff(data > 0))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype("i4")
    firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    terms = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[data > 0])])
    return terms, np.searchsorted(firsts, starts, "right") - 1


def digest_terms(terms: pa.BinaryArray) -> np.ndarray:
    """A 64-bit digest of each term, taking in eight bytes of all terms at a time."""
    offsets, letters = np.frombuffer(terms.buffers()[1], "i4"), np.frombuffer(terms.buffers()[2], "u1")
    eight = np.ndarray((len(letters) + 1,), "<u8", np.append(letters, np.zeros(8, "u1")), 0, (1,))
    left = np.diff(offsets)
    out, live, at = left.astype("u8") * MIX[0], np.flatnonzero(left <= 256), offsets[:-1]
    for i in np.flatnonzero(left > 256):
        out[i] = xxhash.xxh3_64_intdigest(letters[offsets[i] : offsets[i + 1]])
    left, at = left[live], at[live]
    while len(live):
        found = (out[live] ^ eight[at] & BYTES[np.minimum(left, 8)]) * MIX[1]
        found = (found ^ found >> np.uint64(32)) * MIX[2]
        out[live] = found ^ found >> np.uint64(29)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return out


def number_terms(terms: pa.BinaryArray, digests: np.ndarray, exact: bool) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct term, and where the term with each number comes first."""
    _, first, number = np.unique(digests, return_index=True, return_inverse=True)
    if exact and not pa.compute.all(pa.compute.equal(terms, terms.take(pa.array(first[number])))).as_py():
        number = terms.dictionary_encode().indices.to_numpy()
        first = np.unique(number, return_index=True)[1]
    return number, first


def count_terms(docs: DataFrame, by_source: bool, bits: int = 64) -> DataFrame:
    """Uses of each term and documents with it, in slices of the documents: by language, or by source too.

    A slice gives the string itself once for each language, so that few
    strings travel; its other rows have none. ``bits`` is the length of digests.
    """

    def run(batches):
        for batch in slices(batches, "text"):
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            terms, text = find_terms(texts)
            if not len(terms):
                continue
            digests = digest_terms(terms)
            number, named = number_terms(terms, digests, by_source)
            n = len(named)
            groups, group_of = {}, np.empty(len(texts), "i8")
            for i, key in enumerate(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)):
                group_of[i] = groups.setdefault(key if by_source else (key[0], None), len(groups))
            # One key for each text and term; equal ones are uses of a term in a text.
            keys = text * n + number
            keys.sort()
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            uses, in_text = np.diff(np.append(first, len(keys))), keys[first]
            found, at = np.unique(group_of[in_text // n] * n + in_text % n, return_inverse=True)
            group, term = found // n, found % n
            names = list(groups)
            digests = (digests[named] >> np.uint64(64 - bits)).view("i8")
            langs, sources = (pa.array([k[i] for k in names], pa.string()).take(pa.array(group)) for i in (0, 1))
            strings = pa.nulls(len(found), pa.string())
            if by_source:
                lang_of = np.unique([k[0] for k in names], return_inverse=True)[1]
                told = np.zeros(len(found), bool)
                told[np.unique(lang_of[group] * n + term, return_index=True)[1]] = True
                strings = terms.take(pa.array(named[term], mask=~told)).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [langs, sources, pa.array(digests[term]), pa.array(np.bincount(at, uses).astype("i8")), pa.array(np.bincount(at)), strings],
                names=["lang", "source", "digest", "uses", "docs", "term"])

    return docs.mapInArrow(run, TERMS)


def _with(table: DataFrame, kept: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Rows whose language and digest are among ``kept``, sent to every task only if they are few."""
    return table.join(F.broadcast(kept) if kept.count() <= most else kept, ["lang", "digest"])


def kept_terms(docs: DataFrame, least: int, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """The terms in at least ``least`` documents of their language, and their uses by source.

    Both tables name a term by ``digest`` and ``split``, which is empty unless
    several terms share the digest. The first also has the ``term`` itself.
    """
    frequent = count_terms(docs, False, bits).groupBy("lang", "digest").agg(F.sum("docs").alias("docs"))
    frequent = stored(frequent.where(f"docs >= {least}").select("lang", "digest"), "frequent-digests")
    found = stored(_with(count_terms(docs, True, bits), frequent).drop("docs"), "frequent-terms")
    strings = found.where("term is not null").groupBy("lang", "digest").agg(F.min("term").alias("low"), F.max("term").alias("high"))
    terms = stored(strings, "term-strings")
    whole = terms.where("low = high").selectExpr("lang", "digest", "'' split", "low term")
    uses = stored(found.groupBy("lang", "source", "digest").agg(F.sum("uses").alias("uses")), "term-uses")
    shared = terms.where("low < high").select("lang", "digest")
    if shared.isEmpty():
        return whole, uses.withColumn("split", F.lit(""))
    return _split(docs, shared, whole, uses, least, bits)


def _split(docs: DataFrame, shared: DataFrame, whole: DataFrame, uses: DataFrame, least: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """Count the digests in ``shared`` again, by the terms that share them."""
    lettered = "concat_ws(' ', regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\\\\x00-\\\\x40\\\\x5B-\\\\x60\\\\x7B-\\\\x7F]+', 0))"
    numbered = docs.selectExpr("lang", "source", "text", "monotonically_increasing_id() doc")
    each = numbered.selectExpr("lang", "source", "doc", f"explode(split({lettered}, ' ')) split").where("split <> ''")

    def digest(batches):
        for batch in batches:
            terms = pa.array(batch.column("split").to_pylist(), pa.binary())
            found = (digest_terms(terms) >> np.uint64(64 - bits)).view("i8") if len(terms) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], names=[*batch.schema.names, "digest"])

    counted = each.groupBy("lang", "source", "doc", "split").count()
    counted = counted.mapInArrow(digest, "lang string, source string, doc long, split string, count long, digest long")
    counted = stored(_with(counted, shared).groupBy("lang", "source", "digest", "split").agg(F.sum("count").alias("uses"), F.count("*").alias("docs")), "split-uses")
    kept = stored(counted.groupBy("lang", "digest", "split").agg(F.sum("docs").alias("docs")).where(f"docs >= {least}").drop("docs"), "split-terms")
    again = counted.join(kept, ["lang", "digest", "split"]).select("lang", "source", "digest", "uses", "split")
    rest = uses.join(shared, ["lang", "digest"], "left_anti").selectExpr("lang", "source", "digest", "uses", "'' split")
    return whole.unionByName(kept.withColumn("term", F.col("split"))), rest.unionByName(again)


def _share(uses: str) -> str:
    """SQL for the smoothed share of a term in billionths, plus one: exact, as decimals hold the product."""
    return f"1 + cast({SCALE} as decimal(10, 0)) * cast({uses} + {EXTRA} as decimal(19, 0)) div (n + {EXTRA} * v)"


def _distances(table: pa.Table) -> pa.Table:
    """Summed differences between every ``tiles``-th source of a language and all its sources, over some of its terms.

    A row without a digest gives the share that a source has of terms it lacks.
    """
    lacking = pa.compute.is_null(table["digest"])
    base, rows = table.filter(lacking).sort_by("source"), table.filter(pa.compute.invert(lacking))
    sources, lack = base["source"].combine_chunks(), base["share"].to_numpy()
    where = pa.compute.index_in(rows["source"], sources).to_numpy()
    names = pa.compute.binary_join_element_wise(rows["digest"].cast(pa.string()), rows["split"], " ").combine_chunks().dictionary_encode()
    column, shares = names.indices.to_numpy(), rows["share"].to_numpy()
    order = np.argsort(column, kind="stable")
    column, shares, where = column[order], shares[order], where[order]
    mine = np.flatnonzero(np.arange(len(sources)) % table["tiles"][0].as_py() == table["tile"][0].as_py())
    total, width = np.zeros((len(mine), len(sources)), "i8"), max(1, (4 << 20) // len(sources))
    for a in range(0, len(names.dictionary), width):
        some = slice(*np.searchsorted(column, [a, a + width]))
        block = np.repeat(lack[:, None], min(width, len(names.dictionary) - a), axis=1)
        block[where[some], column[some] - a] = shares[some]
        for i, k in enumerate(mine):
            total[i] += np.abs(block - block[k]).sum(axis=1)
    i, j = np.nonzero(mine[:, None] != np.arange(len(sources)))
    return pa.table({"lang": pa.repeat(table["lang"][0], len(i)), "source": sources.take(pa.array(mine[i])), "item": sources.take(pa.array(j)), "value": total[i, j]})


def source_divergence(docs: DataFrame, least: int = 30, most: int = 50, together: int = 100_000, bits: int = 64) -> DataFrame:
    """Compare the vocabularies of all sources of each language.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls are empty strings and
    other columns are not read. The terms in at least ``least`` documents of a
    language count. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``. Part ``pair`` gives the distance to each other source of the
    language: differences of term shares, in billionths, summed over all terms.
    Part ``term`` gives the ``most`` terms that a source uses more than its
    language does. A source without terms is compared like any other, and a
    language without frequent terms has distances of zero. No documents give no
    rows. About ``together`` counts are compared in a task.
    """
    docs = docs.selectExpr(*(f"coalesce({c}, '') {c}" for c in ("text", "lang", "source")))
    terms, uses = kept_terms(docs, least, bits)
    groups = docs.select("lang", "source").distinct()
    sizes = uses.groupBy("lang", "source").agg(F.sum("uses").alias("n"))
    kept = terms.groupBy("lang").agg(F.count("*").alias("v"))
    groups = stored(groups.join(sizes, ["lang", "source"], "left").join(kept, "lang", "left").na.fill(0, ["n", "v"]), "sources")
    langs = groups.groupBy("lang").agg(F.sum("n").alias("n"), F.max("v").alias("v"))
    shares = stored(uses.join(groups, ["lang", "source"]).selectExpr("lang", "source", "digest", "split", "uses", f"{_share('uses')} share"), "shares")

    blocks = 1 + shares.count() // together
    lacking = groups.selectExpr("lang", "source", "cast(null as long) digest", "'' split", f"if(v = 0, 0, {_share('0')}) share", f"explode(sequence(0L, {blocks - 1}L)) block")
    dealt = shares.selectExpr("lang", "source", "digest", "split", "share", f"pmod(hash(digest, split), {blocks}L) block").unionByName(lacking)
    widest = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    tiles = 1 + widest**2 // (4 << 20)  # distances in a task are bounded too
    dealt = dealt.selectExpr("*", f"{tiles} tiles", f"explode(sequence(0, {tiles - 1})) tile")
    pairs = dealt.groupBy("lang", "block", "tile").applyInArrow(_distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    common = uses.groupBy("lang", "digest", "split").agg(F.sum("uses").alias("uses")).join(langs, "lang")
    common = common.selectExpr("lang", "digest", "split", f"{_share('uses')} usual")
    above = shares.join(common, ["lang", "digest", "split"]).where("uses > 0 and share > usual").selectExpr("lang", "source", "digest", "split", "share - usual value")
    # Equal values are told apart by the text, which is joined to the leading ones only.
    leading = above.selectExpr("*", "rank() over (partition by lang, source order by value desc) place").where(f"place <= {most}").drop("place")
    named = leading.join(terms, ["lang", "digest", "split"]).selectExpr("lang", "source", "term item", "value")

    ranked = pairs.withColumn("part", F.lit("pair")).unionByName(named.withColumn("part", F.lit("term"))).selectExpr(
        "lang", "source", "part", "item", "value", "row_number() over (partition by lang, source, part order by value desc, item) rank")
    return ranked.where(f"part = 'pair' or rank <= {most}")


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence of all sources of the documents of a data folder."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
