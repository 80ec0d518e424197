"""Synthetic training data for the PII tagger, for use when no labelled data is available.

Random sentences are sufficient because the tagger only uses word shapes.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "text string, spans array<struct<kind:string,start:long,end:long>>"

# Placeholders: d = digit, o = octet (0-255), h = hex group, w = word, U = uppercase letter.
PII_TEMPLATES = {
    "email": (
        "w@w.w",
        "w.w@w.w",
        "w.dd@wd.w.w",
        "w_wd@w-w.w",
        "Uw.Uw@w.w.w",
        "w+w@w.w",
        "w[at]w.w",
        "w.w(at)w.w",
        "w[at]w[dot]w",
        "w [at] w.w",
        "w.w (at) w.w",
        "w.w @ w.w",
    ),
    "ip": ("o.o.o.o", "h:h:h:h:h:h:h:h", "h:h::h:h:h", "h::h:h:h:h"),
    "card": (
        "dddddddddddddddd",
        "ddddddddddddddd",
        "dddd dddd dddd dddd",
        "dddd-dddd-dddd-dddd",
        "dddd.dddd.dddd.dddd",
        "dddd dddddd ddddd",
    ),
    "phone": (
        "+d (ddd) ddd-dddd",
        "+d-ddd-ddd-dddd",
        "+dd dd dddd dddd",
        "+dd ddd ddddddd",
        "+ddddddddddd",
        "+dd d dd dd dd dd",
        "(ddd) ddd-dddd",
        "(ddd)ddd-dddd",
        "ddd-ddd-dddd",
        "d-ddd-ddd-dddd",
        "ddd.ddd.dddd",
        "(ddd) dddd dddd",
    ),
    "id_number": ("ddd-dd-dddd", "ddd.ddd.ddd-dd", "UUddddddU"),
}

# Non-PII words and numbers. Many of the hard negatives resemble the PII templates above.
FILLER_TEMPLATES = (
    "w",
    "w",
    "w",
    "w",
    "w",
    "w",
    "Uw",
    "Uw",
    "w,",
    "w.",
    "Uw.",
    "w:",
    "w?",
    "UUU",
    "UUUU!!",
    "(w)",
    "[w]",
    '"w"',
    "w-w",
    "w's",
    "w/w",
    "w***",
    "w&&&",
    "#w",
    "w%%%",
    "w$$$",
    "|",
    "-",
    "=",
)
HARD_NEGATIVE_TEMPLATES = (
    "d",
    "dd",
    "ddd",
    "dddd",
    "ddddd",
    "dddddddd",
    "dddddddddd",
    "ddddddddddddd",
    "d.d",
    "d.d.",
    "d.dd.d",
    "wd.d.d",
    "d.ddddddd",
    "d,ddd,ddd",
    "d.ddd.ddd",
    "ddd.ddd.ddd",
    "$ddd.dd",
    "dd%",
    "+d.d",
    "+dd",
    "(dddd)",
    "(ddd)",
    "[dd]",
    "dddd-dd-dd",
    "dd.dd.dddd",
    "dd/dd/dddd",
    "dd-dd-dddd",
    "dd:dd",
    "dd:dd:dd",
    "dddd-dddd",
    "ddd-ddd",
    "ddd-d-dd-dddddd-d",
    "dddd dddd",
    "dd dd dd",
    "UU-ddddd",
    "UUUUdUUddUUUdUUUUdUU",
    "hhhhhhhhhh",
    '"hhhhhhhhhh"',
    "hh-h-h-h-hhh",
    "@w",
    "w @ w",
    "w.w",
    "w.w.w",
    "w://w.w/w",
    "w::w",
    "w_w(w)",
    "w[w]",
)


def generate_labelled_examples(
    spark: SparkSession, count: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate synthetic sentences (`text`) labelled with their PII `spans`."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        [_generate_sentence(rng) for _ in range(count)], SCHEMA
    )


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "d": lambda: rng.choice(string.digits),
        "o": lambda: str(rng.randrange(256)),
        "h": lambda: f"{rng.randrange(1 << 16):x}",
        "w": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 9))),
        "U": lambda: rng.choice(string.ascii_uppercase),
        "dot": lambda: "dot",
    }
    return re.sub("dot|[dohwU]", lambda match: generators[match[0]](), template)


def _generate_sentence(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 12)):
        draw = rng.random()
        if draw < 0.2:
            (kind,) = rng.choices(
                list(PII_TEMPLATES),
                [len(templates) for templates in PII_TEMPLATES.values()],
            )
            value = _fill_template(rng.choice(PII_TEMPLATES[kind]), rng)
            spans.append((kind, len(text), len(text) + len(value)))
            text += value + rng.choice(["", "", "", ".", ","])
        else:
            text += _fill_template(
                rng.choice(
                    HARD_NEGATIVE_TEMPLATES if draw < 0.45 else FILLER_TEMPLATES
                ),
                rng,
            )
        text += " "
    return text, spans
