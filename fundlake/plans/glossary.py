"""Business glossary: plain-text definitions from HTML, and the domain hierarchy.

``clean_glossary`` takes terms with ``term_id, definition`` (HTML).  Row ids
follow the term ids and are assigned without a single-task window.

``glossary_hierarchy`` takes terms with ``term_id, nick_name, name,
term_type, parent_name``.  Terms of type ``Business Domain`` head the
hierarchy; a ``Business Sub Domain`` names its domain (by nick name) as
parent; other terms name their sub domain (by name) as parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.text import clean_html
from fundlake.operators.windows import sequence_numbers

DOMAIN, SUB_DOMAIN = "Business Domain", "Business Sub Domain"

# Term types that are leaves of the hierarchy and report their own name.
LEAF_TYPES = ["Business Metric", "Data Element", "Business Terms"]


def clean_glossary(terms: DataFrame) -> DataFrame:
    """Definitions with entities decoded, tags stripped and spaces collapsed; row ids by term id."""
    t = terms.select("term_id", clean_html(F.col("definition")).alias("definition"))
    return sequence_numbers(t, ["term_id"], "row_id").select("term_id", "row_id", "definition")


def glossary_hierarchy(terms: DataFrame) -> DataFrame:
    """Business domain and sub domain of every term, by two fixed parent lookups.

    Type names may carry template separators (``;``), which are removed.
    Domains report themselves as domain; sub domains report their parent as
    domain and themselves as sub domain; leaves look up their sub domain by
    name and that sub domain's domain by nick name.  A missing parent leaves
    the level NULL.
    """
    t = terms.withColumn("term_type", F.trim(F.regexp_replace("term_type", ";", "")))
    subs = t.where(F.col("term_type") == SUB_DOMAIN).select(
        F.col("name").alias("_sub_name"), F.col("nick_name").alias("_sub_nick"),
        F.col("parent_name").alias("_sub_parent"))
    doms = t.where(F.col("term_type") == DOMAIN).select(F.col("nick_name").alias("_dom_nick"))
    is_leaf = F.col("term_type").isin(*LEAF_TYPES)
    x = (t.join(subs, is_leaf & (F.col("parent_name") == F.col("_sub_name")), "left")
          .join(doms, F.col("_sub_parent") == F.col("_dom_nick"), "left"))
    domain = (F.when(F.col("term_type") == DOMAIN, F.col("nick_name"))
               .when(F.col("term_type") == SUB_DOMAIN, F.col("parent_name"))
               .otherwise(F.col("_dom_nick")))
    sub = (F.when(F.col("term_type") == SUB_DOMAIN, F.col("nick_name"))
            .when(F.col("term_type") != DOMAIN, F.col("_sub_nick")))
    return x.select("term_id", "nick_name", "name", "term_type", domain.alias("business_domain"),
                    sub.alias("business_sub_domain"),
                    F.when(is_leaf, F.col("nick_name")).alias("term_name"))
