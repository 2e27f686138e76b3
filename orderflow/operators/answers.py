"""Grounded answers: on-call questions answered with cited runbook steps.

The assistant must always cite its source.  Here an answer is extractive:
the runbook that best covers the question is chosen, and its most relevant
steps (lines of the current revision) are returned in their own order with
their line numbers, so every sentence of the answer is a quotation that a
human can check.  No text is generated.

Relevance is an inverse-document-frequency weighted overlap of words: a
step scores the sum of ``ln(1 + N / df)`` over the question's words it
contains, where ``N`` is the number of steps and ``df`` the number of steps
holding the word.  A document scores the sum of its steps' scores.  Ties go
to the newest revision, then the greatest doc_id; steps tie by line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderflow.functions.text import terms
from orderflow.operators.runbooks import latest_revisions, passages

STEPS = 3
NO_ANSWER = "no runbook covers this question"


def step_terms(runbooks: DataFrame) -> DataFrame:
    """(doc_id, title, updated_at, line_no, text, term, weight) for every word of every step.

    Steps are the non-blank lines of each title's current revision.  The
    word weights come from a grouped count per word joined back by word;
    the step total is one small aggregate read as a single number.
    """
    docs = latest_revisions(runbooks)
    steps = passages(docs).join(docs.select("doc_id", "title", "updated_at"), "doc_id")
    words = steps.select("*", F.explode(terms(F.col("text"))).alias("term"))
    total = steps.agg(F.count(F.lit(1))).first()[0]
    df = words.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    return words.join(df, "term").withColumn("weight", F.log(F.lit(1.0) + F.lit(float(total)) / F.col("_df"))) \
                .drop("_df")


def grounded_answers(questions: DataFrame, runbooks: DataFrame, keys: list[str], question_col: str = "question",
                     steps: int = STEPS) -> DataFrame:
    """One row per question: the cited runbook, its best ``steps`` lines and the answer text.

    ``questions`` holds ``keys`` (unique per question, NULLs allowed) and
    ``question_col``.  The keys travel packed in one struct, which is never
    NULL, so every join and grouping on it is NULL-safe.  Question words
    meet per-document word counts in an equi-join on the word, so a question
    is paired with each document sharing a word, never with every step; step
    scores are computed only inside the chosen document.  A question sharing no word with any runbook keeps
    NULL citations and the answer ``NO_ANSWER``.
    """
    q = questions.select(F.struct(*keys).alias("_q"), question_col)
    q_terms = q.select("_q", F.explode(terms(F.col(question_col))).alias("term"))
    st = step_terms(runbooks)
    # Terms are distinct per step, so a document's score is the sum over the
    # question's words of weight x the number of its steps holding the word:
    # questions meet one row per (word, document), not one per step.
    doc_terms = (st.groupBy("term", "doc_id", "title", "updated_at")
                   .agg((F.first("weight") * F.count(F.lit(1))).alias("_w")))
    best_doc = (q_terms.join(doc_terms, "term")
                    .groupBy("_q", "doc_id", "title", "updated_at").agg(F.sum("_w").alias("doc_score"))
                    .groupBy("_q")
                    .agg(F.max_by(F.struct("doc_id", "title", "doc_score"),
                                  F.struct("doc_score", "updated_at", "doc_id")).alias("_best"))
                    .select("_q", F.col("_best.doc_id").alias("doc_id"), F.col("_best.title").alias("title"),
                            F.col("_best.doc_score").alias("score")))
    # Step scores are only needed within each question's chosen document.
    hits = (q_terms.join(best_doc.select("_q", "doc_id"), "_q")
                   .join(st, ["term", "doc_id"])
                   .groupBy("_q", "doc_id", "line_no", "text")
                   .agg(F.sum("weight").alias("score"), F.sort_array(F.collect_set("term")).alias("terms")))
    rank = F.row_number().over(Window.partitionBy("_q").orderBy(F.desc("score"), F.asc("line_no")))
    cited = (hits.withColumn("_rank", rank).where(F.col("_rank") <= steps)
                 .groupBy("_q")
                 .agg(F.sort_array(F.collect_list(F.struct("line_no", "text", "terms"))).alias("_steps")))
    answer = F.array_join(F.transform(F.col("_steps"), lambda s: F.format_string("[%d] %s", s["line_no"], s["text"])),
                          "\n")
    return (q.join(best_doc, "_q", "left").join(cited, "_q", "left")
             .select(*[F.col(f"_q.{k}").alias(k) for k in keys], question_col, "doc_id", "title", "score",
                     F.transform(F.col("_steps"), lambda s: s["line_no"]).alias("cited_lines"),
                     F.coalesce(answer, F.lit(NO_ANSWER)).alias("answer")))
