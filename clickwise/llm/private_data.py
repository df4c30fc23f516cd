"""Find personal data in documents: fixed formats, and what looks and reads like them."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.staging import staged
from clickwise.session import table_path

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98

# Formats of each kind. "(?:\G|(?<!x))x++" begins at the start of a run of x, so long runs are read once.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What may be personal data: anything around an @, and any longer run of digits and their separators.
PROPOSALS = {
    "address": r"(?:\G|(?<![^\s@]))[^\s@]++@[^\s@]++",
    "number": r"[+(]?[0-9][0-9\x20().,/:-]{4,}[0-9]",
}
FEATURES = (
    "length", "digits", "spaces", "dots", "dashes", "brackets", "plus", "at_sign", "letters", "groups", "breaks",
    "first_group", "last_group", "luhn", "host", "ends_open", "after_letter", "after_sign", "before_letter", "named",
)
NAMED = r"(?i)(?:mail|phone|tel|call|fax|card|address|contact|reach|mobile)\W*(?:\w+\W+)?$"

# Made-up examples that the trees learn from, none of which the fixed formats find or rule out.
# Each "#" is a digit. Clear forms count wherever they stand, others only after a word that names them.
CLEAR = {
    "phone": ["(###) ###-####", "(###) ### ####", "###-###-####", "###.###.####", "(0##) #### ####", "(0###) ######", "0## #### ####"],
    "email": ["jörg.##@müller.de", "名前##@例え.jp", "josé@correo.es", "li@host.x_y.é.org", "ana@почта.рф"],
    "card": ["4111.1111.1111.1111", "4111  1111  1111  1111", "5500/0000/0000/0004", "3400 - 000000 - 00009", "6011 - 0009 - 9013 - 9424"],
}
NAMED_ONLY = {"phone": ["##########", "### ####", "###-####", "## ## ## ## ##", "### ### ####", "#### ######", "## #### ####"]}
OTHER = [
    "####-##-##", "##/##/####", "##.##.####", "#### ####", "##:##:##", "####-##-## ##:##:##", "#,###,###", "###,###.##", "#######.##",
    "###-#-##-######-#", "#############", "#### #### #### ####", "################", "####.####.####.####", "#####-####", "###-###",
    "####-####", "##, ##, ##, ##", "#.##.###.####", "###.###.###.###", "#. ##. ###", "####/####", "###### ######", "#:##-#:##", "###-##-##",
    "@user##", "a##@b", "x@@y##.z", "me@", "@", "##@##", "f(@a,@b)", "user@host",
]
PLAIN_BEFORE = ["", "and then ", "of the ", "it is ", "in (", "No. ", "on ", "total: ", "x = "]
NAMED_BEFORE = ["call ", "phone: ", "Tel. ", "my mobile is ", "reach me at ", "fax ", "contact: ", "e-mail ", "card no. "]


def _matches(text: Column, name: str, pattern: str) -> Column:
    """All matches of a pattern with the number of characters since the last one and the text around."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    return F.transform(
        F.arrays_zip(found.alias("found"), gaps.alias("gap"), F.slice(gaps, 2, F.greatest(F.size(gaps), F.lit(1))).alias("next")),
        lambda m: F.struct(
            F.lit(name).alias("kind"), m["found"].alias("found"), F.length(m["gap"]).alias("gap"),
            F.right(m["gap"], F.lit(12)).alias("before"), F.left(m["next"], F.lit(1)).alias("after"),
        ),
    )


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int")))
    )
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _holds() -> Column:
    """Whether a match of a format is valid: parts of an address up to 255, digits of cards and phones."""
    digits, found = F.regexp_replace("found", "[^0-9]", ""), F.col("found")
    parts = F.forall(F.split(found, r"\."), lambda p: F.regexp_like(p, F.lit(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
    card = F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    return (
        F.when(F.col("kind") == "ip", parts).when(F.col("kind") == "card", card)
        .when(F.col("kind") == "phone", F.length(digits).between(9, 15)).otherwise(F.col("kind") == "email")
    )


def _features(candidates: DataFrame) -> DataFrame:
    """Format and context of each candidate, as numbers."""
    count = lambda pattern: F.regexp_count("found", F.lit(pattern))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("int")
    plain = F.regexp_replace("found", "[^0-9]", "")
    values = [
        F.length("found"), count("[0-9]"), count(r"\x20"), count(r"\."), count("-"), count("[()]"), count(r"\+"), count("@"),
        count(r"\p{L}"), count("[0-9]+"), count("[,/:]"), F.length(F.regexp_extract("found", "[0-9]+", 0)),
        F.length(F.regexp_extract("found", "([0-9]+)[^0-9]*$", 1)), flag(F.length(plain).between(13, 19) & _luhn(plain)),
        flag(F.col("found").rlike(r"^[^@]+@[^@]+\.[^@.]{2,}$")), flag(F.col("found").rlike(r"[^0-9A-Za-z]$")), flag(F.col("before").rlike(r"[A-Za-z]\s?$")),
        flag(F.col("before").rlike(r"[=:#\"']\s?$")), flag(F.col("after").rlike("[A-Za-z]")), flag(F.col("before").rlike(NAMED)),
    ]
    return candidates.select("*", *(v.cast("double").alias(f) for v, f in zip(values, FEATURES)))


def _proposed_kind() -> Column:
    return F.when(F.col("at_sign") > 0, "email").when(F.col("digits") >= 13, "card").otherwise("phone")


def examples(spark: SparkSession) -> DataFrame:
    """Labelled examples: ``found``, the text around it, and whether it is personal data."""
    forms = [(f, b, 1.0) for own in CLEAR.values() for f in own for b in PLAIN_BEFORE + NAMED_BEFORE]
    forms += [(f, b, float(b in NAMED_BEFORE)) for own in NAMED_ONLY.values() for f in own for b in PLAIN_BEFORE + NAMED_BEFORE]
    forms += [(f, b, 0.0) for f in OTHER for b in PLAIN_BEFORE + NAMED_BEFORE[-1:]]
    rows = []
    for i, (form, before, label) in enumerate(forms):
        digits = iter(str(pow(7, i + 40)))  # any digits do: the features see their number
        found = "".join(next(digits) if c == "#" else c for c in form)
        rows.append((found, f"some words {before}"[-12:], " ,.)"[i % 4], label))
    return spark.createDataFrame(rows, "found string, before string, after string, label double")


def _accepted(candidates: DataFrame, labelled: DataFrame, precision: float) -> DataFrame:
    """Candidates that boosted trees hold for personal data.

    The trees learn from the examples. Each kind then gets the lowest probability, at
    least a half, from which ``precision`` of the accepted examples are personal data.
    """
    labelled = _features(labelled).withColumn("kind", _proposed_kind()).coalesce(1)
    trees = GBTClassifier(maxIter=12, maxDepth=5, seed=11, featuresCol="vector", labelCol="label")
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="vector"), trees]).fit(labelled)
    scored = lambda rows: model.transform(rows).withColumn("chance", F.round(vector_to_array("probability")[1], 2))
    bins = scored(labelled).groupBy("kind", "chance").agg(F.sum("label").alias("right"), F.count("*").alias("n")).collect()
    thresholds = {}
    for kind in {r["kind"] for r in bins}:
        right = total = 0
        for row in sorted((r for r in bins if r["kind"] == kind), key=lambda r: -r["chance"]):
            right, total = right + row["right"], total + row["n"]
            if right >= precision * total and row["chance"] >= 0.5:
                thresholds[kind] = row["chance"]
    least = F.coalesce(*(F.when(_proposed_kind() == k, F.lit(t)) for k, t in thresholds.items()), F.lit(2.0))
    return scored(candidates).where(F.col("chance") >= least)


def find_private_data(documents: DataFrame, labelled: DataFrame | None = None, precision: float = PRECISION) -> DataFrame:
    """Personal data in every whole text, as spans of characters.

    Per document ``spans``, an array of (kind, start, end, is_base) in the order
    email, ip, card, phone and then by start; ends are exclusive. Base spans are valid
    matches of fixed formats. Further spans come from generous proposals that boosted
    trees accept and no base span touches, such as phone numbers without a country
    code. The trees learn from ``labelled`` examples (found, before, after, label), by
    default those of :func:`examples`.
    Null and empty texts have no spans; repeated texts get equal spans; an empty
    table gives no rows; extra columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = FORMATS | PROPOSALS
    some = lambda name: text.contains("@") if name in ("email", "address") else text.rlike("[0-9]")
    matches = F.concat(*(F.when(some(k), _matches(text, k, p)).otherwise(F.slice(_matches(F.lit(""), k, p), 1, 0)) for k, p in patterns.items()))
    rows = staged(documents.select("doc_id", F.monotonically_increasing_id().alias("row"), matches.alias("matches")), "private-matches")
    each = rows.select("row", F.posexplode("matches").alias("at", "match")).select("row", "at", "match.*").where("found is not null")
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    ends = each.withColumn("end", F.sum(F.col("gap") + F.length("found")).over(so_far))
    ends = staged(ends.select("*", (F.col("end") - F.length("found")).alias("start")), "private-ends")
    base = ends.where(F.col("kind").isin(*KINDS) & _holds()).select("row", "kind", "start", "end")

    taken = base.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("taken"))
    touched = F.exists("taken", lambda t: (t["start"] < F.col("end")) & (t["end"] > F.col("start")))
    proposed = ends.where(F.col("kind").isin(*PROPOSALS)).join(taken, "row", "left")
    free = proposed.where(~F.coalesce(touched, F.lit(False))).drop("taken")
    labelled = examples(documents.sparkSession) if labelled is None else labelled
    added = _accepted(_features(free), labelled, precision).select("row", _proposed_kind().alias("kind"), "start", "end")

    spans = base.withColumn("is_base", F.lit(True)).unionByName(added.withColumn("is_base", F.lit(False)))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind", "is_base"))).alias("spans"))
    found = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["is_base"].alias("is_base")))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,is_base:boolean>>")
    return rows.select("doc_id", "row").join(spans, "row", "left").select("doc_id", F.coalesce(found, none).alias("spans"))


def private_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of each kind of personal data per document, and where it stands."""
    found = find_private_data(spark.read.parquet(table_path(sf_dir, "documents")))
    base = F.filter("spans", lambda s: s["is_base"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
