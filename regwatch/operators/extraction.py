"""Accounts extraction: model replies to flags, the rules reader, and the model runner.

Replies are stored raw before parsing, so a rerun or a retried task never pays
for a model call twice. Parsing is JVM-side with the variant type: a reply is
valid when it is a JSON object holding the three flags, each with a JSON
boolean ``present``; everything else goes to the rejects with a reason.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import regwatch
from regwatch.functions.pdf import pdf_text
from regwatch.operators.rubric import FLAG_PATTERNS, KIND_PATTERNS, SENTENCE_BREAK, instruction

FLAGS = ("going_concern", "auditor_resignation", "related_party")
# Stored evidence column of each flag.
EVIDENCE_COLUMNS = {
    "going_concern": "going_concern_ev",
    "auditor_resignation": "auditor_resign_ev",
    "related_party": "related_party_ev",
}
UNKNOWN_KIND = "unknown"
# Put between two texts of one company; it ends a sentence.
TEXT_BREAK = ".\n"
# Leading and trailing white space, an opening fence line and a closing fence.
SURROUNDING_SPACE = r"^\s+|\s+$"
OPENING_FENCE = r"^```[^\n]*(\n|$)"
CLOSING_FENCE = r"```$"


def unfenced(reply: Column) -> Column:
    """The reply without surrounding white space and code fences."""
    trimmed = F.regexp_replace(reply, SURROUNDING_SPACE, "")
    no_open = F.regexp_replace(trimmed, OPENING_FENCE, "")
    return F.regexp_replace(no_open, CLOSING_FENCE, "")


def classify_replies(replies: DataFrame) -> DataFrame:
    """Replies with their parsed document and a reject reason (NULL when valid)."""
    text = F.regexp_replace(unfenced(F.col("reply")), SURROUNDING_SPACE, "")
    # The parser stops after the first value. As the only element of an array the
    # object must span the text: a second value or trailing words break the array.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    doc = F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))
    is_object = (F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
                 & text.startswith("{") & text.endswith("}"))
    df = replies.withColumn("doc", F.when(is_object, doc)).withColumn("is_object", is_object)
    has_flags = F.lit(True)
    for flag in FLAGS:
        present = F.try_variant_get("doc", f"$.{flag}.present", "variant")
        has_flags = has_flags & F.coalesce(F.schema_of_variant(present) == "BOOLEAN", F.lit(False))
    reason = (F.when(F.col("error").isNotNull() | F.col("reply").isNull(), F.lit("error"))
              .when(~F.col("is_object"), F.lit("not_json"))
              .when(~has_flags, F.lit("missing_flag")))
    return df.withColumn("reason", reason)


def parsed_flags(classified: DataFrame) -> DataFrame:
    """Flag columns of classified replies, one row per reply, with ``valid``."""
    cols = [F.col("company_number"), F.col("reason").isNull().alias("valid")]
    for flag in FLAGS:
        cols.append(F.try_variant_get("doc", f"$.{flag}.present", "boolean").alias(flag))
        cols.append(F.try_variant_get("doc", f"$.{flag}.evidence", "string").alias(EVIDENCE_COLUMNS[flag]))
    cols.append(F.coalesce(F.try_variant_get("doc", "$.accounts_kind", "string"),
                           F.lit(UNKNOWN_KIND)).alias("accounts_kind"))
    cols.append(F.col("model"))
    cols.append(F.col("requested_at").alias("extracted_at"))
    return classified.select(*cols)


def latest_per_company(flags: DataFrame) -> DataFrame:
    """The flags of each company's latest valid reply.

    Validity decides inside the aggregate, so the reply is parsed once: a
    filter before it would be pushed down and parse the reply again.
    """
    row = F.struct(*[c for c in flags.columns if c not in ("company_number", "valid")])
    latest = F.max_by(row, F.when(F.col("valid"), F.col("extracted_at")))
    return (flags.groupBy("company_number").agg(latest.alias("r"))
            .where(F.col("r").isNotNull())
            .select("company_number", "r.*"))


def latest_valid_replies(replies: DataFrame) -> DataFrame:
    """Each company's latest valid reply, unparsed."""
    row = F.struct(*replies.columns)
    return (classify_replies(replies).where(F.col("reason").isNull()).groupBy("company_number")
            .agg(F.max_by(row, "requested_at").alias("r")).select("r.*"))


def parse_extractions(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Extracted flags (latest valid reply per company) and the rejected replies."""
    classified = classify_replies(replies)
    flags = latest_per_company(parsed_flags(classified))
    rejects = classified.where(F.col("reason").isNotNull()).select(
        "company_number", "model", "requested_at", "reason", "reply")
    return flags, rejects


# ---------------------------------------------------------------------------
# Offline rules reader
# ---------------------------------------------------------------------------


def _any_of(patterns: list[str]) -> str:
    """One Java pattern matching where any of ``patterns`` matches; a flag such
    as ``(?i)`` stays inside its own group."""
    return "|".join(f"(?:{p})" for p in patterns)


def _shows(include: list[str], exclude: list[str]):
    inc, exc = _any_of(include), _any_of(exclude)
    if exc:
        return lambda s: s.rlike(inc) & ~s.rlike(exc)
    return lambda s: s.rlike(inc)


def extract_with_rules(documents: DataFrame, text_col: str = "text",
                       model: str = "rules-v1") -> DataFrame:
    """Read the three flags, their evidence and the accounts kind from text.

    A deterministic stand-in for the model that follows the same rubric, not
    a copy of its output. ``documents`` has ``company_number``, ``text_col``
    and ``fetched_at``; the result has the extracted-flags columns. Each
    flag's matching sentences are found once, in a projection of their own,
    and a sentence is scanned by one pattern per include or exclude list.
    """
    sentences = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), SENTENCE_BREAK),
                         lambda s: s != "")
    kind = F.lit(UNKNOWN_KIND)
    for name, pattern in reversed(KIND_PATTERNS):
        kind = F.when(F.col(text_col).rlike(pattern), F.lit(name)).otherwise(kind)
    hits = documents.select(
        "company_number", "fetched_at", kind.alias("accounts_kind"), sentences.alias("sentences"),
    ).select(
        "company_number", "fetched_at", "accounts_kind",
        *[F.filter("sentences", _shows(FLAG_PATTERNS[flag]["include"], FLAG_PATTERNS[flag]["exclude"]))
          .alias(f"hits_{flag}") for flag in FLAGS],
    )
    cols = [F.col("company_number")]
    for flag in FLAGS:
        found = F.col(f"hits_{flag}")
        cols.append((F.size(found) > 0).alias(flag))
        cols.append(F.coalesce(F.try_element_at(found, F.lit(1)), F.lit("")).alias(EVIDENCE_COLUMNS[flag]))
    cols += [F.col("accounts_kind"), F.lit(model).alias("model"), F.col("fetched_at").alias("extracted_at")]
    return hits.select(*cols)


def readable_documents(accounts_documents: DataFrame, accounts_pdfs: DataFrame) -> DataFrame:
    """Per company, all there is to read: its XHTML text and its stored PDF's text."""
    xhtml = accounts_documents.where(F.col("doc_text") != "").select(
        "company_number", F.col("doc_text").alias("xhtml"), F.col("fetched_at").alias("xhtml_at"))
    pdf = accounts_pdfs.select("company_number", pdf_text(F.col("pdf_bytes")).alias("pdf"),
                               F.col("fetched_at").alias("pdf_at"))
    df = xhtml.join(pdf, "company_number", "full")
    # The break between the texts keeps a sentence from running across them.
    text = F.nullif(F.concat_ws(TEXT_BREAK, "xhtml", F.nullif("pdf", F.lit(""))), F.lit(""))
    # A generator rather than a filter keeps the PDF text from being computed twice.
    return df.select(
        "company_number",
        F.explode(F.array_compact(F.array(text))).alias("text"),
        F.greatest("xhtml_at", "pdf_at").alias("fetched_at"),
    )


# ---------------------------------------------------------------------------
# Model runner
# ---------------------------------------------------------------------------

MODEL_REPLY_SCHEMA = (
    "company_number string, model string, reply string, error string, requested_at timestamp"
)


def model_inputs(accounts_documents: DataFrame, accounts_pdfs: DataFrame) -> DataFrame:
    """What the model reads per company: the stored PDF's bytes, or the XHTML text where there is no PDF."""
    text = accounts_documents.where(F.col("doc_text") != "").select("company_number", F.col("doc_text").alias("text"))
    pdf = accounts_pdfs.select("company_number", F.col("pdf_bytes").alias("pdf"))
    return text.join(pdf, "company_number", "full").select(
        "company_number", "pdf", F.when(F.col("pdf").isNull(), F.col("text")).alias("text"))


def extract_with_model(documents: DataFrame,
                       client_factory: Callable[[], Callable[[str, str, bytes | str], str]],
                       model: str, requested_at: datetime) -> DataFrame:
    """Send each document with the rubric to a caller-supplied model and keep its raw reply or error.

    ``documents`` has ``company_number`` and either ``pdf`` or ``text``.
    ``client_factory()`` is called once per partition and returns
    ``model_fn(company_number, instruction, content) -> reply text``, where
    content is a PDF's bytes or a text. One failure never stops the batch. The
    result has the landed model-replies columns, stamped with the run's
    ``requested_at``; write it out before parsing so retried tasks and reruns
    make no new calls.
    """
    # Ship this package's code inside the task, so workers need no install of it.
    cloudpickle.register_pickle_by_value(regwatch)
    stamp = pd.Timestamp(requested_at)
    stamp = stamp.tz_localize("UTC") if stamp.tzinfo is None else stamp.tz_convert("UTC")
    question = instruction()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model_fn = client_factory()
        for batch in batches:
            replies, errors = [], []
            for number, pdf, text in zip(batch["company_number"], batch["pdf"], batch["text"]):
                try:
                    replies.append(model_fn(number, question, text if pdf is None else bytes(pdf)))
                    errors.append(None)
                except Exception as err:
                    replies.append(None)
                    errors.append(f"{type(err).__name__}: {err}")
            yield pd.DataFrame({
                "company_number": batch["company_number"],
                "model": model,
                "reply": replies,
                "error": errors,
                "requested_at": stamp,
            })

    return documents.select("company_number", "pdf", "text").mapInPandas(run, MODEL_REPLY_SCHEMA)
