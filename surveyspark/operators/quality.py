"""Finding records that should not enter an analysis unseen.

Rows equal in every column are first counted, so a record that was delivered
many times is one row with its number of copies from then on.  Records are
shuffled once, by household: copies and rows of the same key then lie together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.sources.ingest import RECORD_KEYS
from surveyspark.sources.tables import SurveyTables

#: Columns of a person's row that name the member it belongs to.
_MEMBER_OF = {"women": ("survey_id", "v001", "v002", "v003"),
              "children": ("survey_id", "v001", "v002", "b16")}


def questionable_records(tables: SurveyTables, file: str) -> DataFrame:
    """The distinct records of a file that have an issue, one row for each issue.

    ``n_rows`` says how many delivered rows the issue concerns: for
    ``repeated`` those beyond the first of equal ones, else all copies.
    ``conflicting`` marks records whose key has another, different record;
    ``unmatched`` women and listed children without a household member;
    ``outside_fieldwork`` interviews before or after their survey's fieldwork.
    """
    df = getattr(tables, file)
    household = RECORD_KEYS[file][:3]
    records = df.repartition(*household).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    same_key = Window.partitionBy(*RECORD_KEYS[file])
    issues = {
        "repeated": F.col("_copies") - 1,
        "conflicting": F.when(F.count(F.lit(1)).over(same_key) > 1, F.col("_copies")),
    }
    records = records.withColumns({f"_{name}": n for name, n in issues.items()})
    if file in _MEMBER_OF:
        member = tables.members.select(
            *(F.col(c).alias(f"_m{i}") for i, c in enumerate(RECORD_KEYS["members"]))
        ).distinct().withColumn("_is_member", F.lit(True))
        listed = F.col("b16") >= 1 if file == "children" else F.lit(True)
        same = [F.col(c) == F.col(f"_m{i}") for i, c in enumerate(_MEMBER_OF[file])]
        records = records.join(member, same, "left").withColumn(
            "_unmatched", F.when(listed & F.col("_is_member").isNull(), F.col("_copies"))
        ).drop("_is_member", *(f"_m{i}" for i in range(4)))
        issues["unmatched"] = None
    if "interviewed_at" in df.columns:
        period = tables.survey_registry.select(
            F.col("survey_id").alias("_survey"), "fieldwork_start", "fieldwork_end")
        late = F.expr("interviewed_at < fieldwork_start OR interviewed_at > fieldwork_end")
        records = records.join(period, F.col("survey_id") == F.col("_survey"), "left").withColumn(
            "_outside_fieldwork", F.when(late, F.col("_copies"))
        ).drop("_survey", "fieldwork_start", "fieldwork_end")
        issues["outside_fieldwork"] = None
    found = F.inline(F.array(*(
        F.struct(F.lit(name).alias("issue"), F.col(f"_{name}").cast("long").alias("n_rows"))
        for name in issues)))
    return records.select(*df.columns, found).where("n_rows > 0")


def issue_counts(quarantined: dict[str, DataFrame]) -> DataFrame:
    """Rows concerned per survey, file and issue."""
    out = None
    for file, df in quarantined.items():
        part = df.groupBy("survey_id", "issue").agg(F.sum("n_rows").alias("n_rows")).select(
            "survey_id", F.lit(file).alias("file"), "issue", "n_rows")
        out = part if out is None else out.unionByName(part)
    return out
