"""Find credentials in texts, in built-in Spark expressions only.

Some strings give themselves away: an assignment to a password or token, an
access key identifier, a long hexadecimal number. Others are weak evidence: a
user name, a random-looking word, a server address. These count only as parts of
one credential. An interval join brings the parts of a text together that lie
within the same scope, and a weak part is reported when its complement is there:
an identifier with a secret, a secret with an identifier, an address with both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table, written
from roadpulse.operators.sizing import broadcast_if_small

# Kinds that count by themselves, in the order in which spans at the same place are listed.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]+"
HEX = "[0-9a-f]+"
# Weak kinds. A word is a candidate secret when it has 20 characters, a digit and letters of both cases.
IDENTIFIER = r"""(?i:\b(?:user|username|login|account|client_?id|access_?key_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}"""
WORD = r"(?<![A-Za-z0-9/+_-])[A-Za-z0-9/+_-]{20,}+"
ENDPOINT = r"""(?i:\b(?:https?|s3a?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?))://[^\s"'<>]{3,}"""
KINDS = ["assign", "access", "hex", "identifier", "secret", "endpoint"]

# Parts of a credential lie at most so many characters apart.
SCOPE = 200
# Matches whose places are worked out together.
GROUP = 256


def _spans(text: Column, kind: str, pattern: str, worth: str | None = None, fits=None) -> Column:
    """All leftmost non-overlapping matches as (start, end, kind), in characters; ``fits`` drops matches.

    ``worth`` is a quicker pattern that every text with a match to keep holds.
    """
    quoted = F.lit(pattern)
    found = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, quoted, F.lit(0)).alias("match"))
    empty = F.array().cast("array<struct<start:bigint,end:bigint,kind:int,match:string>>")
    zero = F.lit(0).cast("long")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        new = F.struct(start.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind"), part["match"].alias("match"))
        keep = part["match"].isNotNull() if fits is None else part["match"].isNotNull() & fits(part["match"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(new))).otherwise(state["spans"]).alias("spans"))

    def length(parts: Column) -> Column:
        return F.aggregate(parts, zero, lambda n, part: n + F.length(part["before"]) + F.coalesce(F.length(part["match"]), F.lit(0)))

    def in_groups(parts: Column) -> Column:
        """All spans. Each addition copies its list, so long lists are built from groups of matches."""
        groups = F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(GROUP)), lambda i: F.slice(parts, i, GROUP))
        begins = F.aggregate(groups, F.array(zero), lambda done, group: F.concat(done, F.array(F.element_at(done, -1) + length(group))))
        return F.flatten(F.zip_with(groups, F.slice(begins, 1, F.size(begins) - 1), lambda group, at: F.aggregate(
            group, F.struct(at.alias("at"), empty.alias("spans")), add, lambda s: s["spans"])))

    # The one-element array gives the matches a name, so that they are searched for once.
    spans = F.flatten(F.transform(F.array(found), in_groups))
    short = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.when(text.rlike(worth or pattern), short).otherwise(F.array().cast("array<struct<start:bigint,end:bigint,kind:int>>"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by place, comma-joined."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _confirmed(parts: DataFrame) -> DataFrame:
    """The weak parts (row, start, end, kind) that have their complement within the scope.

    Each part lies in the cell of its start and, as a neighbour, in the cells
    on both sides, so the join meets only parts of the same stretch of a text.
    """
    cell = F.floor(F.col("start") / SCOPE)
    weak = parts.where(F.col("kind") >= 3).withColumn("cell", cell).distinct()
    role = F.element_at(F.array(*map(F.lit, ["secret", "identifier", "secret", "identifier", "secret", "endpoint"])), F.col("kind") + 1)
    # A part that begins cells earlier still reaches into the scope if it is long.
    near = (parts.withColumn("cell", F.explode(F.sequence(cell - 1, F.floor(F.col("end") / SCOPE) + 1)))
            .select("row", "cell", F.col("start").alias("from"), F.col("end").alias("to"), role.alias("role")).distinct())
    own = near.groupBy("row", "cell", "role").agg(F.collect_set(F.struct("from", "to")).alias("spans"))
    reach = F.exists("spans", lambda s: (s["from"] <= F.col("end") + SCOPE) & (s["to"] >= F.col("start") - SCOPE))
    met = (weak.join(own, ["row", "cell"]).where(reach).groupBy("row", "start", "end", "kind")
           .agg(F.max((F.col("role") == "identifier").cast("int")).alias("identifier"),
                F.max((F.col("role") == "secret").cast("int")).alias("secret")))
    return met.where("identifier = 1 and secret = 1").select("row", "start", "end", "kind")


def credential_spans(docs: DataFrame) -> DataFrame:
    """Every credential in the texts of ``docs`` (doc_id, text).

    Returns (doc_id, row, strong, linked), one row per input row: the hash of both
    columns, and arrays of (start, end, kind), places counted in characters from
    0, end exclusive, kind an index into ``KINDS``. ``strong`` holds what counts by itself, ``linked``
    the weak parts that others confirm. Null and empty texts have none. Repeated rows
    stay, each with its spans; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))

    def random_looking(word: Column) -> Column:
        return word.rlike("[0-9]") & word.rlike("[a-z]") & word.rlike("[A-Z]") & ~word.startswith("AKIA")

    long_enough = F.concat(*[
        _spans(text, "assign", ASSIGN, fits=lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 8),
        _spans(text, "access", "AKIA[A-Z0-9]{12,}"),
        _spans(text, "hex", "[0-9a-f]{32,}")])
    weak = F.concat(_spans(text, "identifier", IDENTIFIER), _spans(text, "secret", WORD, fits=random_looking),
                    _spans(text, "endpoint", ENDPOINT))
    found = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), long_enough.alias("strong"), weak.alias("weak"))
    # A weak part that overlaps a strong one is the same finding.
    alone = F.filter("weak", lambda w: ~F.exists("strong", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    found = written(found.withColumn("weak", alone), "credentials")

    parts = found.where(F.size("weak") > 0).select("row", F.explode(F.concat("strong", "weak")).alias("p")).select("row", "p.*")
    linked = _confirmed(parts).groupBy("row").agg(F.collect_list(F.struct("start", "end", "kind")).alias("linked"))
    return found.join(linked, "row", "left").select(
        "doc_id", "row", "strong", F.coalesce("linked", F.array().cast("array<struct<start:bigint,end:bigint,kind:int>>")).alias("linked"))


def redacted(docs: DataFrame, mark: str = "[secret]", most: int = 100_000) -> DataFrame:
    """``docs`` with every credential in its text replaced by ``mark``; all columns and rows stay.

    Findings of up to ``most`` documents are broadcast, so that texts need no shuffle.
    """
    spans = F.array_sort(F.concat("strong", "linked")).alias("__spans")
    found = written(credential_spans(docs).where("size(strong) + size(linked) > 0").select(F.col("row").alias("__row"), spans)
                    .dropDuplicates(["__row"]), "redactions")
    text = docs["text"]
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def replace(state: Column, span: Column) -> Column:
        before = F.substr(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.when(span["start"] >= state["at"], F.struct(span["end"].alias("at"), F.concat(state["out"], before, F.lit(mark)).alias("out"))).otherwise(
            F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out")))

    clean = F.aggregate("__spans", start, replace, lambda s: F.concat(s["out"], F.substr(text, (s["at"] + 1).cast("int"))))
    joined = docs.join(broadcast_if_small(found, most), F.xxhash64(docs["doc_id"], text) == F.col("__row"), "left")
    return joined.select(*[F.when(F.col("__row").isNull(), text).otherwise(clean).alias("text") if c == "text" else docs[c] for c in docs.columns])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts, a digest and the places of all credentials in every document."""
    found = credential_spans(read_table(spark, root, "documents"))
    counts = [F.expr(f"cast(size(filter(strong, s -> s.kind = {k})) as long)").alias(f"n_{name}") for k, name in enumerate(KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("strong")).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.concat("strong", "linked")).alias("spans"))
