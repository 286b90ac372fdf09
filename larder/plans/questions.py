"""Assistant retrieval queries over a log of questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import questions
from larder.plans.inputs import Inputs, SUMMARY_COLUMNS, select_known


def question_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged question routed to the Gold datasets its keywords name."""
    return questions.route_questions(Inputs(spark, tables_dir).table("questions")).select("question_id", "dataset")


def _evidence(inp: Inputs):
    routed = questions.route_questions(inp.table("questions"))
    summary = select_known(inp.summary, SUMMARY_COLUMNS)
    return routed, questions.question_evidence(routed, questions.evidence_cells(inp.health, summary)), summary


def question_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the Gold evidence gathered for each routed question."""
    return _evidence(Inputs(spark, tables_dir))[1]


def question_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text context an assistant would receive for each logged question."""
    inp = Inputs(spark, tables_dir)
    routed, evidence, summary = _evidence(inp)
    return questions.question_context(routed, evidence, inp.health, summary)


# DuckDB statement stating the keyword routing of the question log.
QUESTION_ROUTING_SQL = """
WITH q AS (SELECT question_id, lower(coalesce(question, '')) AS t FROM questions),
hits AS (
    SELECT question_id, 'stock_risk' AS dataset FROM q
    WHERE t LIKE '%risk%' OR t LIKE '%stock out%' OR t LIKE '%stockout%' OR t LIKE '%critical%'
       OR t LIKE '%run out%' OR t LIKE '%shortage%' OR t LIKE '%empty%' OR t LIKE '%zero%' OR t LIKE '%days%'
    UNION ALL
    SELECT question_id, 'overstocked' FROM q
    WHERE t LIKE '%overstock%' OR t LIKE '%excess%' OR t LIKE '%too much%' OR t LIKE '%surplus%'
       OR t LIKE '%holding%'
    UNION ALL
    SELECT question_id, 'regional' FROM q
    WHERE t LIKE '%europe%' OR t LIKE '%european%' OR t LIKE '%region%' OR t LIKE '%country%'
       OR t LIKE '%countries%' OR t LIKE '%germany%' OR t LIKE '%uk%' OR t LIKE '%france%'
       OR t LIKE '%spain%' OR t LIKE '%italy%'
)
SELECT question_id, dataset FROM hits
UNION ALL
SELECT question_id, 'inventory' FROM q WHERE question_id NOT IN (SELECT question_id FROM hits)
"""
