"""Finding leaked credentials, and linking the parts of one.

Some texts are credentials by their form: assignments to a password-like name, cloud access
identifiers, long hexadecimal strings. Others are only suspicious: a login name, a service
address or a random-looking string stands in many harmless texts. Such weak candidates are
reported only when a complementary part lies in the same scope, with at most ``SCOPE``
characters between the two: an identifier or address needs a secret near it, a random string
needs an identifier or an address. Parts that overlap are one string and confirm nothing.

Everything is a DataFrame expression. Spark's functions give the matches and the text
between them, so a running sum of lengths gives positions. The scopes are joined as
intervals: positions are cut into bins as long as a scope, and each bin keeps, for each role, the
first and last place where a part starts and where one ends. A candidate looks for starts in the bins
from its own end on, and for ends in the bins up to its own start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.common import staged, text_or_empty

SCOPE = 200

# The lookaheads name the first two letters of the words that follow. They change no match, but pass by
# most places of a text faster than trying each word there.
ASSIGN = r"""(?=[APSTapst][AEOPaeop])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LOGIN = r"""(?=[ACLUaclu][CLOSclos])(?i:user_?name|user|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}"""
ENDPOINT = r"(?=[AFHJMRafhjmr][DEMOTdemot])(?i:https?|ftp|jdbc:[a-z]+|mongodb|redis|amqp)://[^\x20\x09-\x0D\"'<>]{4,}"
RANDOM = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}={0,2}"

# Kind, pattern, role; base kinds are reported wherever they stand, weak ones need a partner.
# A greedy run of N characters or more is the same as any run that is then measured.
KINDS = [
    ("assign", ASSIGN, "secret"),
    ("access", r"AKIA[A-Z0-9]{16,}", "identifier"),
    ("hex", r"[0-9a-f]{24,}", "secret"),
    ("login", LOGIN, "identifier"),
    ("endpoint", ENDPOINT, "endpoint"),
    ("random", RANDOM, "secret"),
]
BASE_KINDS = ["assign", "access", "hex"]
SHORTEST_ASSIGNED = 6
PARTNERS = {"identifier": ["secret"], "endpoint": ["secret"], "secret": ["identifier", "endpoint"]}


def _matches(text: Column, rank: int, pattern: str) -> Column:
    """For each match: its kind, the characters before it since the last one, and its length.

    Null or empty for a text without a match. Most texts have none, and are searched only once.
    """
    passes = F.lit(True)
    before = F.transform(F.split(text, pattern, -1), lambda part: F.length(part))

    def described(match: Column) -> Column:
        ok = F.length(F.regexp_extract(match, ASSIGN, 2)) >= SHORTEST_ASSIGNED if pattern == ASSIGN else passes
        return F.struct(F.length(match).alias("size"), ok.alias("ok"))

    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), described)
    # There is one part more than there are matches; the last pair is dropped below.
    pairs = F.arrays_zip(before.alias("gap"), found.alias("found"))
    matches = F.transform(
        F.filter(pairs, lambda pair: pair["found"].isNotNull()),
        lambda pair: F.struct(
            F.lit(rank).alias("kind"), pair["gap"].alias("gap"), pair["found"]["size"].alias("size"), pair["found"]["ok"].alias("ok")
        ),
    )
    # Addresses are sought only in texts with this mark, which is found faster.
    return F.when(text.contains("://") if pattern == ENDPOINT else text.rlike(pattern), matches)


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row for each row of ``docs``: its id as ``doc_id``, and ``spans``.

    ``spans`` is an array of ``start``, ``rank`` (position in ``KINDS``), ``end`` and ``kind``,
    in that order; positions are code points and ``end`` is exclusive. A null or empty text has
    no spans. Repeated rows, and rows that repeat an id or have none, each get their own
    result. A weak candidate can lie inside a base span. An empty table gives an empty result.
    """
    text = text_or_empty(text_col)
    every = F.flatten(F.array_compact(F.array(*(_matches(text, i, pattern) for i, (_, pattern, _) in enumerate(KINDS)))))
    # Written once: numbers of rows and matches then stay the same for every later step.
    rows = staged(
        docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), every.alias("matches")),
        "credentials",
    )
    in_order = Window.partitionBy("row", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    matches = rows.select("row", F.posexplode("matches").alias("pos", "match")).select("row", "pos", "match.*")
    roles = F.array(*(F.lit(role) for _, _, role in KINDS))
    parts = (
        matches.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(in_order))
        .where("ok")
        .select("row", "kind", (F.col("end") - F.col("size")).alias("start"), "end")
        .withColumn("role", F.element_at(roles, F.col("kind") + 1))
    )
    base = F.col("kind") < len(BASE_KINDS)
    found = parts.where(base).unionByName(_linked(parts.where(~base), parts, scope))
    names = F.array(*(F.lit(kind) for kind, _, _ in KINDS))
    spans = found.groupBy("row").agg(
        F.sort_array(
            F.collect_list(
                F.struct("start", F.col("kind").alias("rank"), "end", F.element_at(names, F.col("kind") + 1).alias("kind"))
            )
        ).alias("spans")
    )
    none = F.array().cast(spans.schema["spans"].dataType)
    return rows.join(spans, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def _linked(weak: DataFrame, parts: DataFrame, scope: int) -> DataFrame:
    """The ``weak`` candidates with a complementary part at most ``scope`` characters before or after."""

    def bins(place: str) -> Column:
        return F.floor(F.col(place) / scope)

    # One row for each bin, role and kind of edge, however many parts it holds, so no pairs are multiplied.
    edges = parts.select("row", "role", F.explode(F.create_map(F.lit("start"), "start", F.lit("end"), "end")).alias("edge", "place"))
    edges = edges.groupBy("row", "role", "edge", bins("place").alias("bin")).agg(F.min("place").alias("first"), F.max("place").alias("last"))
    edges = edges.select(*(F.col(name).alias(f"part_{name}") for name in edges.columns))
    wanted = F.create_map(*(F.lit(x) for role, others in PARTNERS.items() for x in (role, ",".join(others))))
    # Where to look: the edge of the partner, the bin, and between which places the edge has to lie.
    after, before = (F.col("end"), F.col("end") + scope), (F.col("start") - scope, F.col("start"))
    places = [
        ("start", bins("end"), *after),
        ("start", bins("end") + 1, *after),
        ("end", bins("start"), *before),
        ("end", bins("start") - 1, *before),
    ]
    looks = [
        F.struct(F.lit(edge).alias("edge"), number.alias("bin"), low.alias("low"), high.alias("high"))
        for edge, number, low, high in places
    ]
    probes = weak.withColumn("partner", F.explode(F.split(wanted[F.col("role")], ","))).withColumn("look", F.explode(F.array(*looks)))
    # A bin is as long as the scope, so one of its two outermost edges lies in range if any does.
    here = (
        (F.col("row") == F.col("part_row"))
        & (F.col("partner") == F.col("part_role"))
        & (F.col("look.edge") == F.col("part_edge"))
        & (F.col("look.bin") == F.col("part_bin"))
    )
    near = (F.col("part_last") >= F.col("look.low")) & (F.col("part_first") <= F.col("look.high"))
    return probes.join(edges, here & near, "left_semi").select(*weak.columns).distinct()
