"""The extraction rubric: what counts as each accounts flag, as data.

The same rubric is the instruction sent to a model and the pattern set of the
offline rules reader. Patterns use a syntax shared by Java and Python regular
expressions and avoid lookaround. In doubt the answer is false: a sentence
must match an include pattern and no exclude pattern.
"""

from __future__ import annotations

import json
import re

# What counts for each flag, and what looks like it but does not.
QUESTIONS = {
    "going_concern": (
        "doubt about survival: a material uncertainty, accounts not drawn up as a going concern, or an audit "
        "report that stresses the matter",
        "the usual sentence that the directors adopt the going concern basis"),
    "auditor_resignation": (
        "an auditor left office by resigning or being removed",
        "an auditor staying on or standing for another term"),
    "related_party": (
        "a real and sizeable deal with a director, their close family, key managers or a business tied to them",
        "balances within the group, a statement that nothing took place, or use of the disclosure exemption"),
}
KINDS = ("full", "dormant", "micro", "abridged", "unknown")


def instruction() -> str:
    """The rubric as text for a model, with the reply format that the parser reads."""
    lines = [f"- {flag}: true for {shows}; false for {not_so}." for flag, (shows, not_so) in QUESTIONS.items()]
    answer = {flag: {"present": False, "evidence": "quote, or empty"} for flag in QUESTIONS}
    answer["accounts_kind"] = " | ".join(KINDS)
    return "\n".join(["Answer these questions about the attached accounts. An unclear case is false.", *lines,
                      "Reply with one JSON object and nothing else:", json.dumps(answer)])


# Per flag: sentences that show it, and sentences that must not count.
FLAG_PATTERNS = {
    "going_concern": {
        "include": [
            r"(?i)material uncertainty.*going concern|going concern.*material uncertainty",
            r"(?i)basis other than (that of )?(a |the )?going concern",
            r"(?i)(emphasis of matter|draw attention).*going concern",
        ],
        "exclude": [
            r"(?i)\b(no|not|without)\b[^,]{0,40}\bmaterial uncertaint",
            r"(?i)\bmaterial uncertaint.*\b(not|no longer|never)\b.{0,20}\b(exist|arise|identif|remain|present|appl)",
        ],
    },
    "auditor_resignation": {
        "include": [
            r"(?i)\bauditors?\b.*\b(resigned|resignation|removed|removal)\b",
        ],
        "exclude": [
            r"(?i)reappoint",
            r"(?i)\b(no|not|never|neither)\b.*\b(resigned|resignation|removed|removal)\b",
            # Asked or weighed, not done.
            r"(?i)\b(whether|should|could|would|may|might)\b[^,;]{0,60}\b(resign|remove|be removed|removal of)\b",
        ],
    },
    "related_party": {
        "include": [
            r"(?i)\b(paid|rent|loan|advanced|purchased|sold|lease[sd]?|services|fees|owed)\b.*"
            r"\b(director|spouse|close family|key management|connected|controlled by)\b",
            r"(?i)\b(director|spouse|close family|key management|connected|controlled by)\b.*"
            r"\b(paid|rent|loan|advanced|purchased|sold|lease[sd]?|services|fees|owed)\b",
        ],
        "exclude": [
            r"(?i)\bno (related party )?transactions\b",
            r"(?i)\b(no|nor|neither|none of the)\b[^,;]{0,60}\b(paid|rent|loans?|advanced|purchased|sold|lease[sd]?|services"
            r"|fees|owed|amounts?|balances?)\b",
            r"(?i)\b(was|were|is|are|has|have|had|did|do) (not|never)\b[^,;]{0,40}\b(pay|paid|receive\w*|loan\w*|advanced?"
            r"|purchased?|sell|sold|leased?|owed?|made)\b",
            r"(?i)\bexemption\b",
            r"(?i)group undertakings|wholly owned|fellow subsidiar|parent company",
        ],
    },
}

# Accounts kind by the first pattern that matches anywhere in the document.
KIND_PATTERNS = [
    ("dormant", r"(?i)\bdormant throughout\b|\bhas not traded\b"),
    ("micro", r"(?i)\bmicro-entity\b"),
    ("abridged", r"(?i)\babridged accounts\b"),
    ("full", r"(?i)\bfull statutory accounts\b"),
]

# Sentences end at ".", "!", "?" or ";" followed by white space.
SENTENCE_BREAK = r"[.!?;]\s+"


def read_text(text: str) -> dict:
    """Apply the rubric to one document's text and return the reply object.

    A small per-document helper for callers that read documents one at a time,
    such as a stand-in model; corpus-wide reading uses the Spark operator.
    """
    sentences = [s for s in re.split(SENTENCE_BREAK, text or "") if s]
    reply: dict = {}
    for flag, patterns in FLAG_PATTERNS.items():
        hits = [s for s in sentences
                if any(re.search(p, s) for p in patterns["include"])
                and not any(re.search(p, s) for p in patterns["exclude"])]
        reply[flag] = {"present": bool(hits), "evidence": hits[0] if hits else ""}
    kind = next((k for k, p in KIND_PATTERNS if re.search(p, text or "")), "unknown")
    reply["accounts_kind"] = kind
    return reply


def rubric_reply(text: str) -> str:
    """The rubric's answer for one document as JSON text, as a model would reply."""
    return json.dumps(read_text(text))
