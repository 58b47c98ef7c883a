"""Secrets in texts: fixed patterns, and random strings told from ordinary identifiers by Markov models.

Two character-level Markov models, one of random strings and one of ordinary identifiers, give the
log-likelihood ratio of each long run of key characters. The stretch of it that is far likelier as a random string counts as
a secret, whatever stands around it; what fixed patterns have found is blanked out beforehand. Everything runs as DataFrame functions.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchrecon.llm.columns import unused_name

#: Kind, pattern, its group that holds the secret, and that group's least length. Failing matches use up their text all the same.
PATTERNS = (
    ("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Runs that the models judge.
LEAST_STRETCH = 20
RANDOM_KIND, RANDOM_RUN = "random", rf"[A-Za-z0-9+/_-]{{{LEAST_STRETCH},}}"
#: Log-likelihood ratio (natural) from which a stretch is a random string, for each character.
LEAST_RATIO = 0.25
#: Letters by which a likely stretch may reach into an ordinary part beside it.
OVERLAP = 4
#: Transitions that a character's overall frequency counts for.
PRIOR = 8
#: Matches whose places are added up at a time, so that the work grows with their number and not with its square.
BLOCK = 256

#: Ordinary identifiers and long words, to learn their transitions from.
IDENTIFIERS = """
get_user_name set_default_value max_retry_count is_authenticated last_modified_date connection_timeout_seconds
application_settings total_number_of_items shipping_address_line customer_reference_number database_connection_string
getElementById addEventListener setTimeoutInterval toLowerCase isInstanceOf HttpServletRequest AbstractBeanFactory
NullPointerException createDocumentFragment StringBuilder ConcurrentHashMap requestAnimationFrame preventDefaultAction
MAX_BUFFER_SIZE DEFAULT_CONFIG_PATH ENVIRONMENT_VARIABLE CONTENT_TYPE_HEADER APPLICATION_JSON INTERNAL_SERVER_ERROR
main-navigation-menu content-security-policy access-control-allow-origin margin-bottom-large background-color-primary
usr/local/share/applications home/user/documents/reports/annual var/log/system/messages assets/images/background/header
index_page_2 version_10_release chapter-12-introduction report_2019_final section_3_summary image_001_thumbnail
internationalization responsibilities characteristically misunderstanding straightforwardness telecommunications
Geschwindigkeitsbegrenzung Verantwortlichkeiten Wirtschaftswissenschaften Krankenversicherung Unterhaltungselektronik
anticonstitutionnellement developpement extraordinairement approvisionnement responsabilidades desafortunadamente
electrodomesticos caracteristicas administraciones environmentally representatives implementation configuration
information organization understanding international communication relationship performance availability
"""


def labelled_tokens(spark: SparkSession) -> DataFrame:
    """Samples to train on, made from checksums in the usual forms.

    Ordinary strings are the identifiers above and what programs name things by: UUIDs, instances with a short code, dated paths
    and gene sequences. Random ones are keys in hexadecimal capitals and base64.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    coded = F.base64(F.unhex(digest))
    word = F.element_at(F.array(*[F.lit(word) for word in IDENTIFIERS.split()]), (F.col("id") % len(IDENTIFIERS.split()) + 1).cast("int"))
    uuid = F.concat_ws("-", *[F.substring(digest, at, size) for at, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    named = [word, uuid, F.concat_ws("-", word, F.substring(digest, 1, 9), F.substring(digest, 12, 5)),
             F.concat_ws("/", F.lit("data"), word, F.date_format(F.date_add(F.lit("2001-01-01"), (F.col("id") * 37).cast("int")), "yyyy-MM-dd")),
             F.substring(F.translate(digest, "0123456789abcdef", "ACGTACGTACGTACGT"), 1, 40)]
    keys = [F.upper(F.substring(digest, 1, 40)), F.regexp_replace(coded, "=", ""), F.regexp_replace(coded, "[+/=]", ""), F.upper(F.substring(coded, 1, 32))]
    samples = [spark.range(200).select(F.explode(F.array(*kinds)).alias("token"), F.lit(random).alias("random")) for kinds, random in ((named, False), (keys, True))]
    return samples[0].unionByName(samples[1])


def train_markov_ratio(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each pair of ASCII characters, at 128 * first + second.

    ``samples`` has token and random (whether it is a random string). Without samples of both kinds, all
    ratios are 0.
    """
    letters = F.filter(F.split("token", ""), lambda c: (c != "") & (F.ascii(c) < 128) & (F.ascii(c) > 0))
    pairs = F.zip_with(letters, F.slice(letters, 2, F.size(letters)), lambda a, b: F.ascii(a) * 128 + F.ascii(b))
    counted = samples.where("token <> '' AND random IS NOT NULL").select("random", F.explode(pairs).alias("pair")).where("pair IS NOT NULL")
    seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for random, pair, n in counted.groupBy("random", "pair").count().collect():  # at most 2 * 128 ** 2 rows
        seen[random][pair] = n
    ratios = [0.0] * (128 * 128)
    if not (seen[True] and seen[False]):
        return ratios
    symbols = sorted({c for pairs in seen.values() for pair in pairs for c in divmod(pair, 128)})
    chances = {kind: _transitions(pairs, symbols) for kind, pairs in seen.items()}
    for pair, chance in chances[True].items():
        ratios[pair] = math.log(chance / chances[False][pair])
    return ratios


def _transitions(pairs: Counter, symbols: list[int]) -> dict[int, float]:
    """The chance of each second character after a first one; pairs seen seldom lean on how frequent the second one is."""
    after, overall = Counter(), Counter()
    for pair, n in pairs.items():
        after[pair // 128] += n
        overall[pair % 128] += n
    total = sum(overall.values()) + len(symbols) / 2
    return {
        128 * a + b: (pairs[128 * a + b] + PRIOR * (overall[b] + 0.5) / total) / (after[a] + PRIOR)
        for a in symbols for b in symbols
    }


def _random_stretch(token: Column, ratios: Column) -> Column:
    """Where the stretch with the highest log-likelihood ratio above ``LEAST_RATIO`` for each character starts and ends.

    It has at least ``LEAST_STRETCH`` characters; without one that is likelier as a random string, it is null. One pass
    keeps the sum of what each character has above that ratio, and the lowest such sum that lies a stretch or more behind.
    """
    letters = F.transform(F.split(token, ""), lambda c: F.ascii(c))
    pairs = F.zip_with(letters, F.slice(letters, 2, F.greatest(F.size(letters), F.lit(1))), lambda a, b: a * 128 + F.coalesce(b, F.lit(0)))
    above = F.transform(pairs, lambda pair: ratios[pair] - LEAST_RATIO)
    # Beside each value, the one a stretch before it; none at first.
    delayed = F.transform(F.array(above), lambda own: F.zip_with(
        own, F.slice(F.concat(F.array_repeat(F.lit(None).cast("double"), LEAST_STRETCH), own), F.lit(1), F.size(own)), lambda new, old: F.struct(new.alias("new"), old.alias("old"))
    ))[0]

    def add(so_far: Column, value: Column) -> Column:
        at, total, behind = so_far["at"] + 1, so_far["total"] + value["new"], so_far["behind"] + F.coalesce(value["old"], F.lit(0.0))
        lower = behind < so_far["lowest"]
        lowest, since = F.least(so_far["lowest"], behind), F.when(lower, at - LEAST_STRETCH).otherwise(so_far["since"])
        better = (at >= LEAST_STRETCH) & (total - lowest >= so_far["best"])
        return F.struct(
            at.alias("at"), total.alias("total"), behind.alias("behind"), lowest.alias("lowest"), since.alias("since"),
            F.when(better, total - lowest).otherwise(so_far["best"]).alias("best"),
            F.when(better, F.struct(since.alias("start"), at.alias("end"))).otherwise(so_far["found"]).alias("found"),
        )

    start = F.struct(
        F.lit(0).alias("at"), *(F.lit(0.0).alias(name) for name in ("total", "behind", "lowest")), F.lit(0).alias("since"), F.lit(0.0).alias("best"),
        F.lit(None).cast("struct<start: int, end: int>").alias("found"),
    )
    return F.aggregate(delayed, start, add, lambda so_far: so_far["found"])


def _to_part_ends(token: Column, stretch: Column) -> Column:
    """A stretch moved to the ends of the parts that it lies in, between separators; up to ``OVERLAP`` letters of others are left out."""
    separator, letter = "[/+_-]", "[^/+_-]"
    inside = F.substring(token, stretch["start"] + 1, stretch["end"] - stretch["start"])
    early, late = F.regexp_extract(inside, f"^{letter}{{0,{OVERLAP}}}{separator}", 0), F.regexp_extract(inside, f"{separator}{letter}{{0,{OVERLAP}}}$", 0)
    before, after = F.substring(token, F.lit(1), stretch["start"]), F.substring(token, stretch["end"] + 1, F.length(token))
    start = F.when(early != "", stretch["start"] + F.length(early)).otherwise(F.length(F.regexp_extract(before, f"^(?:.*{separator})?", 0)))
    end = F.when(late != "", stretch["end"] - F.length(late)).otherwise(stretch["end"] + F.length(F.regexp_extract(after, f"^{letter}*", 0)))
    return F.when(stretch.isNotNull(), F.struct(start.alias("start"), end.alias("end")))


def _matches(text: Column, pattern: str, group: int) -> Column:
    """All matches as structs: the text before each, the whole match and its ``group``. The text after the last one has no match."""
    return F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )


def _spans(text: Column, rank: int, kind: str, pattern: str, group: int, stretch) -> Column:
    """Spans of the matches of ``pattern``, in order; positions are code points.

    ``stretch`` makes of a match what part of it counts, as start and end, or null. Places are added up within blocks of matches, and
    then over the blocks.
    """
    span = "array<struct<start: int, rank: int, end: int, kind: string>>"

    def add(so_far: Column, match: Column) -> Column:
        start = so_far["end"] + F.length(match["before"])
        part = stretch(match)
        found = F.array(F.struct((start + part["start"]).alias("start"), F.lit(rank).alias("rank"), (start + part["end"]).alias("end"), F.lit(kind).alias("kind")))
        return F.struct((start + F.length(match["whole"])).alias("end"), F.when(part.isNotNull(), F.concat(so_far["spans"], found)).otherwise(so_far["spans"]).alias("spans"))

    none = F.array().cast(span)
    matches = F.filter(_matches(text, pattern, group), lambda match: match["whole"].isNotNull())
    blocks = F.transform(F.array(matches), lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / BLOCK).cast("int")),
        lambda k: F.aggregate(F.slice(all_, k * BLOCK + 1, F.lit(BLOCK)), F.struct(F.lit(0).alias("end"), none.alias("spans")), add),
    ))[0]

    def shifted(block: Column, offset: Column) -> Column:
        return F.transform(block["spans"], lambda s: F.struct((s["start"] + offset).alias("start"), s["rank"].alias("rank"), (s["end"] + offset).alias("end"), s["kind"].alias("kind")))

    found = F.transform(F.array(blocks), lambda all_: F.flatten(F.zip_with(
        all_, F.aggregate(all_, F.array(F.lit(0)), lambda ends, block: F.concat(ends, F.array(F.element_at(ends, -1) + block["end"]))),
        lambda block, offset: F.when(block.isNotNull(), shifted(block, offset)).otherwise(none),
    )))[0]
    return F.when(text.rlike(pattern), found).otherwise(none)


def _blanked(text: Column, pattern: str, group: int, least: int) -> Column:
    """The text with as many blanks in place of each secret that ``pattern`` finds."""
    kept = F.transform(_matches(text, pattern, group), lambda match: F.concat(
        match["before"], F.when(F.length(match["value"]) >= least, F.repeat(F.lit(" "), F.length(match["whole"]))).otherwise(F.coalesce(match["whole"], F.lit("")))
    ))
    return F.when(text.rlike(pattern), F.array_join(kept, "")).otherwise(text)


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """Add ``secrets`` to each row: structs of start, end (exclusive), both in code points, and kind, in page order.

    Pattern matches come as they are; random strings are looked for in the text around them.
    Null texts count as empty. A column named secrets is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def long_enough(least: int):
        return lambda match: F.when(F.length(match["value"]) >= least, F.struct(F.lit(0).alias("start"), F.length(match["whole"]).alias("end")))

    fixed = F.concat(*[_spans(whole, k, kind, pattern, group, long_enough(least)) for k, (kind, pattern, group, least) in enumerate(PATTERNS)])
    rest = unused_name(docs, "_rest")
    found = docs.withColumn(rest, whole)
    for _, pattern, group, least in PATTERNS:
        found = found.withColumn(rest, _blanked(F.col(rest), pattern, group, least))
    random = _spans(F.col(rest), len(PATTERNS), RANDOM_KIND, RANDOM_RUN, 0, lambda match: F.transform(F.array(_random_stretch(match["whole"], table)), lambda found: _to_part_ends(match["whole"], found))[0])
    return found.withColumn("secrets", F.array_sort(F.concat(fixed, random))).drop(rest)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in each text of ``documents``: counts and a digest of pattern matches, and all spans."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, train_markov_ratio(labelled_tokens(spark))).select("doc_id", "secrets")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda s: s["kind"] != RANDOM_KIND)
    return found.select("doc_id", *(counted(kind) for kind, *_ in PATTERNS), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
