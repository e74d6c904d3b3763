"""Secret scan with multipart credential linking.

Strong findings (assigned secrets, access key ids, long hexadecimal strings) are reported by
themselves.  Weak candidates are only worth reporting together: a random-looking token, an
account name and a service address are each common, but side by side they are a credential.
So weak secrets need an identifier or endpoint within the scope, identifiers need a secret,
and endpoints need both.

The link is an interval join.  Positions are cut into bins as wide as the scope; per document
and bin only the first and last place of each role are kept, and each candidate meets its own
bin and the two beside it.  That decides the range condition exactly and never pairs all parts
of a document with each other.

Only Spark's own functions are used.  Places of matches come from the lengths of the pieces
between them, in code points.  Defined results: a null text has no findings; repeated rows each
get the same findings; rows with one id but different texts are told apart; existing columns
with the output names are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPE = 300
STRETCH = 4096
GROUP = 128

# Strong patterns: kind, pattern, the group whose length counts and the least length.
STRONG = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}+", 0, 32),
}
# Weak patterns by role.  A secret is a run of key characters with a digit, a capital and a small letter;
# "=" may stand before it, as in an assignment, or pad its end, but is not part of the run.
WEAK = {
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}+={0,2}",
    "identifier": r"""(?i:\b(?:user|user_?name|login|account|client_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,64}""",
    "endpoint": r"(?i:\b(?:https?|postgres|mysql|mongodb|redis|amqp|ssh|ftp))://[A-Za-z0-9._:-]{4,255}",
}
# What each strong kind counts as when weak candidates are linked.
ROLE = {"assign": "secret", "hex": "secret", "access": "identifier"}
ROLES = ["secret", "identifier", "endpoint"]
KINDS = [*STRONG, *WEAK]
_SPANS = "array<struct<start:int,end:int,kind:string>>"


def spans(text: str, pattern: str, kind: str, group: int = 0, least: int = 1) -> Column:
    """Leftmost non-overlapping matches as (start, end, kind), without those whose group is too short."""
    quoted = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    # the end of the last match so far travels with the list, which grows by whole groups of matches:
    # a list that grew by single ones would be copied for each of them
    folded = F.expr(f"""aggregate(
        transform(array(arrays_zip(split({text}, {quoted}), regexp_extract_all({text}, {quoted}, 0), regexp_extract_all({text}, {quoted}, {group}))),
                  all -> transform(sequence(0, size(all) div {GROUP}), g -> slice(all, g * {GROUP} + 1, {GROUP})))[0],
        struct(0 as at, cast(array() as array<{_SPANS}>) as groups),
        (acc, matches) -> aggregate(matches, struct(acc.at as at, cast(array() as {_SPANS}) as found),
            (sum, x) -> struct(
                sum.at + length(x.`0`) + coalesce(length(x.`1`), 0) as at,
                if(length(x.`2`) >= {least},
                   concat(sum.found, array(struct(sum.at + length(x.`0`) as start,
                                                  sum.at + length(x.`0`) + length(x.`1`) as end, '{kind}' as kind))),
                   sum.found) as found),
            sum -> struct(sum.at as at, concat(acc.groups, array(sum.found)) as groups)),
        acc -> flatten(acc.groups))""")
    return F.when(F.col(text).rlike(pattern), folded).otherwise(F.expr(f"cast(array() as {_SPANS})"))


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """(doc, links) with the weak candidates that have what they need within ``scope`` characters."""
    placed = parts.withColumn("bin", F.expr(f"part.start div {scope}"))
    ends = [f(F.when(F.col("role") == r, F.col("part.start"))).alias(f"{n}_{r}")
            for r in ROLES for n, f in (("first", F.min), ("last", F.max))]
    bins = placed.groupBy("doc", "bin").agg(*ends).withColumn("beside", F.explode(F.array(*map(F.lit, (-1, 0, 1)))))
    near = placed.filter("weak").join(bins.withColumn("bin", F.col("bin") + F.col("beside")), ["doc", "bin"])

    def has(role: str) -> Column:
        gap = (F.when(F.col("beside") == 0, 0)  # one bin is no wider than the scope
               .when(F.col("beside") == 1, F.col("part.start") - F.col(f"last_{role}"))
               .otherwise(F.col(f"first_{role}") - F.col("part.start")))
        return F.coalesce(F.bool_or(F.col(f"last_{role}").isNotNull() & (gap <= scope)), F.lit(False)).alias(f"has_{role}")

    enough = F.expr("CASE role WHEN 'secret' THEN has_identifier OR has_endpoint WHEN 'identifier' THEN has_secret "
                    "ELSE has_secret AND has_identifier END")
    return (near.groupBy("doc", "part", "role").agg(*map(has, ROLES)).filter(enough)
            .groupBy("doc").agg(F.collect_list("part").alias("links")))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """Add ``secrets``: array of (start, end, kind) of all strong findings and linked candidates, by place."""
    inside = "secrets"
    found = docs.withColumn(inside, F.struct(
        F.struct(F.col(key).alias("id"), F.xxhash64(F.col(text)).alias("text")).alias("doc"),
        F.concat(*[spans(text, pattern, kind, group, least) for kind, (pattern, group, least) in STRONG.items()]).alias("strong"),
        F.concat(*[spans(text, pattern, role) for role, pattern in WEAK.items()]).alias("weak")))
    role = F.create_map(*[F.lit(x) for pair in ROLE.items() for x in pair])
    each = found.select(f"{inside}.*").select(
        "doc", F.explode_outer(F.expr("concat(transform(weak, p -> struct(p as part, true as weak)), transform(strong, p -> struct(p as part, false as weak)))")).alias("p")).filter(F.col("p").isNotNull())
    parts = each.select("doc", "p.part", "p.weak", F.when(F.col("p.weak"), F.col("p.part.kind")).otherwise(
        F.element_at(role, F.col("p.part.kind"))).alias("role"))
    links = _linked(parts, scope).select(F.col("doc").alias("linked_doc"), "links")
    rank = F.create_map(*[F.lit(x) for pair in enumerate(KINDS) for x in reversed(pair)])
    every = F.concat(F.col(f"docs.{inside}.strong"), F.coalesce(F.col("linked.links"), F.expr(f"cast(array() as {_SPANS})")))
    ranked = F.array_sort(F.transform(every, lambda s: F.struct(s.start, F.element_at(rank, s.kind).alias("rank"), s.end, s.kind)))
    placed = F.transform(ranked, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))).alias(inside)
    return (found.alias("docs").join(links.alias("linked"), F.col(f"docs.{inside}.doc").eqNullSafe(F.col("linked.linked_doc")), "left")
            .select(*[placed if c == inside else F.col(f"docs.`{c}`") for c in found.columns]))


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace each run of findings in the text by ``mark``; texts without findings stay as they are.

    A text is cut into stretches of ``STRETCH`` characters, each with the findings that reach into it, so
    the time grows with the text and not with findings times length.
    """
    found = scan(docs, key, text)
    # a finding that began in an earlier stretch is only left out here; its mark stands where it began
    cut = F.expr(f"""array_join(transform(regexp_extract_all(`{text}`, '(?s).{{1,{STRETCH}}}', 0), (part, i) -> aggregate(
        filter(secrets, s -> s.start < (i + 1) * {STRETCH} and s.end > i * {STRETCH}), struct(i * {STRETCH} as at, '' as done),
        (acc, s) -> if(s.start < acc.at, struct(greatest(acc.at, s.end) as at, acc.done as done),
                       struct(s.end as at, concat(acc.done, substring(part, acc.at - i * {STRETCH} + 1, s.start - acc.at), '{mark}') as done)),
        acc -> concat(acc.done, substring(part, acc.at - i * {STRETCH} + 1)))), '')""")
    return found.withColumn(text, F.when(F.size("secrets") > 0, cut).otherwise(F.col(text))).select(*docs.columns)
