"""Build training examples for the PII tagger from annotations or an unlabelled corpus.

Without annotations, synthetic PII is injected into corpus passages, both in standard formats and
in formats the regex patterns miss. Non-PII numbers are also injected as negative examples.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from loadlens.llm.common.batches import sanitize_utf8
from loadlens.llm.common.frames import bounded_sample, sample_excerpt
from loadlens.llm.common.spans import Span
from loadlens.llm.pii.patterns import KINDS, luhn_remainder, pattern_spans
from loadlens.llm.pii.tagger import Example

PASSAGE_LENGTH = 300
NUM_SYNTHETIC_EXAMPLES = 4000

# Format templates for each PII kind. Placeholders: "#" is a digit, "B" a number up to 255, "H" up to
# four hex digits, "W" a word and "D" a top-level domain.
PII_TEMPLATES = {
    "email": (
        "W@W.D",
        "W.W@W.D",
        "W.##@W#.W.D",
        "W_W#@W-W.D",
        "W+W@W.W.D",
        "W [at] W [dot] D",
        "W.W(at)W.D",
        "W[at]W.D",
        "W (at) W (dot) D",
    ),
    "ip": (
        "B.B.B.B",
        "B.B.B.B",
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "H:H:H:H:H:H:H:H",
        "H:H::H:H",
    ),
    "card": (
        "4###############",
        "5###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "37## ###### #####",
        "34#############",
    ),
    "phone": (
        "+# (###) ###-####",
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0## #### ####",
    ),
}
NON_PII_TEMPLATES = (
    "#",
    "##",
    "###",
    "19##",
    "#.#",
    "#.#.",
    "v#.##.#",
    "20##-0#-1#",
    "1#/0#/20##",
    "1#.0#.20##",
    "1#:3#",
    "20##-0#-2# 1#:4#:0#",
    "$#,###.##",
    "#,###,###",
    "##%",
    "(19##)",
    "19##-20##",
    "#####",
    "########",
    "#.######",
    "W=HHHHH",
    '"HHHHHHHHHH"',
    "W#W##W#",
    "@W",
    "W.D",
    "https://W.D/W/##",
    "isbn 978-#-###-#####-#",
    "W at W",
    "W-W",
    "[##]",
    "## ### # ####",
    "W: W",
    "(W)",
    "W_W",
)
_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es")
_DELIMITER_PAIRS = (("", ""),) * 6 + (
    ("", "."),
    ("", ","),
    ("(", ")"),
    ("<", ">"),
    ('"', '"'),
    (": ", ";"),
)
_DEFAULT_PASSAGE = (
    "Please write to us or call at any time, and we will answer as soon as we can."
)


def sample_annotated_examples(
    labelled_df: DataFrame, max_documents: int = 2000
) -> list[Example]:
    """Sample up to ``max_documents`` rows of ``text`` and ``spans``, an array of (kind, start, end) structs.

    Spans with null fields or out-of-bounds offsets are dropped.
    """
    sanitized_df = labelled_df.select(sanitize_utf8().alias("text"), "spans")
    valid_spans = F.filter(
        "spans",
        lambda span: span.kind.isNotNull()
        & (span.start >= 0)
        & span.end.between(span.start + 1, length("text")),
    )
    sampled_rows = (
        bounded_sample(sanitized_df, max_documents, "text")
        .select("text", valid_spans)
        .collect()
    )
    return sorted(
        Example(text, [Span(span.kind, span.start, span.end) for span in spans or []])
        for text, spans in sampled_rows
    )


def build_corpus_examples(docs: DataFrame, max_documents: int = 2000) -> list[Example]:
    """Run `generate_synthetic_examples` on one short passage from each of up to ``max_documents`` documents."""
    sample_df = bounded_sample(
        docs.select(sanitize_utf8().alias("text")), max_documents, "text"
    )
    passages = sample_df.select(sample_excerpt(col("text"), PASSAGE_LENGTH)).collect()
    return generate_synthetic_examples(sorted(passage for (passage,) in passages))


def generate_synthetic_examples(
    passages: Sequence[str], seed: int = 0
) -> list[Example]:
    """Return regex-labelled passages, plus examples built by injecting synthetic values into unmatched ones."""
    rng = Random(seed)
    examples = [
        Example(passage, pattern_spans(passage))
        for passage in [_DEFAULT_PASSAGE, *passages]
    ]
    word_lists = [
        text.split() for text, spans in examples if text.strip() and not spans
    ]
    synthetic_examples = [
        _inject_synthetic_values(rng.choice(word_lists), rng)
        for _ in range(NUM_SYNTHETIC_EXAMPLES)
    ]
    return [example for example in examples if example.spans] + synthetic_examples


def _inject_synthetic_values(words: Sequence[str], rng: Random) -> Example:
    text, spans = "", []
    for _ in range(3):
        start = rng.randrange(len(words))
        text += "".join(
            word + " " for word in words[start : start + rng.choice((0, 1, 3, 6, 12))]
        )
        kind = rng.choice((*KINDS, None, None, None))
        value = _generate_value(kind, rng)
        prefix, suffix = rng.choice(_DELIMITER_PAIRS)
        if kind:
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
        text += f"{prefix}{value}{suffix} "
    return Example(text[:-1], spans)


def _generate_value(kind: str | None, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "B": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "H": lambda: f"{rng.getrandbits(rng.choice((8, 16, 16))):x}",
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
        "D": lambda: rng.choice(_DOMAINS),
    }
    template = rng.choice(PII_TEMPLATES[kind] if kind else NON_PII_TEMPLATES)
    value = re.sub("[#BHWD]", lambda match: generators[match[0]](), template)
    if kind == "card":
        return value[:-1] + str(
            -luhn_remainder(re.sub("[ -]", "", value[:-1]) + "0") % 10
        )
    return value
