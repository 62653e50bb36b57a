"""Survey responses: several export layouts mapped to one response table.

Each survey layout (read with :func:`fundlake.sources.files.read_survey_export`)
names its fields differently.  A layout spec maps every common field to a
rule over that layout's columns; :func:`standardise_survey` turns a spec into
one ``select`` of built-in expressions, and :func:`stack_surveys` stacks the
layouts by name.  A column a layout lacks reads as NULL, so one spec shape
serves every layout.

Rules (tuples):

* ``("text", col, fallback, ...)``  - first non-blank of the columns, trimmed;
* ``("date", col)``                 - the date part of a ``yyyy-MM-dd...`` text;
* ``("days", start, end)``          - whole days from the start date to the end date;
* ``("number", col)``               - lenient number (NULL when unreadable);
* ``("multi", col, ...)``           - non-blank answers joined with ``", "``;
* ``("map", col, mapping)``         - code looked up in a literal map (miss: NULL);
* ``("const", value)``              - a literal.

Levels and scores are passed through as answered; no net score is derived.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.parse import to_date_lenient, to_number
from fundlake.functions.rules import recode
from fundlake.functions.text import first_non_blank, join_selected

COMMON_FIELDS = ["survey", "response_id", "member_number", "start_date", "end_date", "duration_days",
                 "score", "level", "provider_number", "comments", "selected_reasons"]


def _col(df: DataFrame, name: str) -> Column:
    return F.col(f"`{name}`") if name in df.columns else F.lit(None).cast("string")


def _rule(df: DataFrame, rule: Sequence) -> Column:
    kind, args = rule[0], rule[1:]
    if kind == "text":
        return first_non_blank(*[_col(df, a) for a in args])
    if kind == "date":
        return to_date_lenient(F.substring(_col(df, args[0]), 1, 10), ["yyyy-MM-dd"])
    if kind == "days":
        s, e = (to_date_lenient(F.substring(_col(df, a), 1, 10), ["yyyy-MM-dd"]) for a in args)
        return F.datediff(e, s)
    if kind == "number":
        return to_number(_col(df, args[0])).cast("double")
    if kind == "multi":
        return F.when(join_selected([_col(df, a) for a in args]) != "",
                      join_selected([_col(df, a) for a in args]))
    if kind == "map":
        return recode(F.trim(_col(df, args[0])), args[1])
    if kind == "const":
        return F.lit(args[0])
    raise ValueError(f"unknown rule {kind!r}")


def standardise_survey(raw: DataFrame, spec: Mapping[str, Sequence]) -> DataFrame:
    """One layout's responses as the common fields (missing rules give NULL)."""
    cols = []
    for field in COMMON_FIELDS:
        expr = _rule(raw, spec[field]) if field in spec else F.lit(None)
        cols.append(expr.alias(field))
    out = raw.select(*cols)
    return out.select(*[F.col(c).cast(t) for c, t in [
        ("survey", "string"), ("response_id", "string"), ("member_number", "string"), ("start_date", "date"),
        ("end_date", "date"), ("duration_days", "int"), ("score", "double"), ("level", "string"),
        ("provider_number", "string"), ("comments", "string"), ("selected_reasons", "string")]])


def stack_surveys(layouts: Sequence[tuple[DataFrame, Mapping[str, Sequence]]]) -> DataFrame:
    """All layouts standardised and stacked by column name."""
    frames = [standardise_survey(raw, spec) for raw, spec in layouts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def survey_responses(layouts: Sequence[tuple[DataFrame, Mapping[str, Sequence]]]) -> DataFrame:
    """Stacked responses of all layouts that name a member (non-blank member number)."""
    out = stack_surveys(layouts)
    return out.where(F.col("member_number").isNotNull() & (F.trim("member_number") != ""))


# Survey catalogue ---------------------------------------------------------------------

SURVEY_RECORD = "id string, name string, ownerId string, lastModified string, creationDate string, isActive boolean"
QUESTION_RECORD = "QuestionID string, QuestionText string, DataExportTag string, QuestionType string, Selector string"


def _split(col: str, prefix: str) -> list[Column]:
    ts = F.try_to_timestamp(F.col(col))
    return [F.col(col).alias(prefix), ts.alias(f"{prefix}_timestamp"), F.to_date(ts).alias(f"{prefix}_date"),
            F.date_format(ts, "HH:mm:ss").alias(f"{prefix}_time")]


def survey_catalog(surveys: DataFrame) -> DataFrame:
    """Survey metadata with each stamp kept as text and split into timestamp, date and time.

    ``surveys`` are records ``id, name, ownerId, lastModified, creationDate,
    isActive`` (for example read from landed pages with
    ``read_json_records``); unreadable stamps give NULL parts.
    """
    return surveys.select(F.col("id").alias("survey_id"), F.col("name").alias("survey_name"),
                          F.col("ownerId").alias("survey_owner_id"), *_split("lastModified", "last_modified"),
                          *_split("creationDate", "creation_date"), F.col("isActive").alias("is_active"))


def survey_questions(questions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Question definitions tagged with their survey's current name.

    ``questions`` carry ``survey_id, QuestionID, QuestionText``; the survey
    name comes from the catalogue by a left join on the survey id.
    """
    names = catalog.select("survey_id", "survey_name")
    return questions.join(names, "survey_id", "left").select(
        "survey_id", "survey_name", F.col("QuestionID").alias("question_id"),
        F.col("QuestionText").alias("question_text"))


# Survey extracts ---------------------------------------------------------------------------

# Interactions of the clinic satisfaction extract.
CLINIC_INTERACTIONS = ["Eye Care", "Dental"]


def survey_extracts(responses: DataFrame, providers: DataFrame, branches: DataFrame, as_of=None,
                    years: int = 5) -> DataFrame:
    """Responses since 1 July ``years`` years before ``as_of`` with provider and branch details,
    tagged by extract: ``clinic`` (eye-care and dental interactions only), ``display`` and ``analysis``.

    ``responses`` carry ``survey_id, response_id, start_date, interaction,
    provider_number, branch_id, score, level``; ``providers`` carry
    ``provider_number, provider_name``; ``branches`` carry ``branch_id,
    branch_name``.  Each extract holds each response once.
    """
    today = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    start = F.make_date(F.year(F.add_months(today, -12 * years)), F.lit(7), F.lit(1))
    r = responses.where(F.to_date("start_date") >= start)
    r = (r.join(providers.select("provider_number", "provider_name").dropDuplicates(["provider_number"]),
                "provider_number", "left")
          .join(branches.select("branch_id", "branch_name").dropDuplicates(["branch_id"]), "branch_id", "left"))
    clinic = r.where(F.col("interaction").isin(*CLINIC_INTERACTIONS)).withColumn("extract", F.lit("clinic"))
    return (clinic.unionByName(r.withColumn("extract", F.lit("display")))
                  .unionByName(r.withColumn("extract", F.lit("analysis"))))
