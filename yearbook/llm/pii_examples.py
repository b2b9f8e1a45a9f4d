"""Synthetic labelled data for bootstrapping the PII tagger.

Each line is random filler text mixed with PII values and hard negatives (numbers and codes that resemble PII).
Labelled examples from your own corpus can extend or replace this dataset.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from yearbook.llm.tagger import SPANS_SCHEMA

# Template placeholders: # is a digit, % a hex digit, ^ an uppercase letter, ~ a word and * a capitalized word.
# Square brackets delimit the labelled span.
PII_TEMPLATES = {
    "contact": (
        "[~@~.~]",
        "[~.~@~.~]",
        "[~.##@~#.~.~]",
        "[~.#@~#.~.~]",
        "[*.*@~-~.~]",
        "[~_~##@~.~.~]",
        "[~.~ (at) ~ (dot) ~]",
        "[~(at)~.~]",
        "[+# (###) ###-####]",
        "[+## ## #### ####]",
        "[+## ### #######]",
        "[+###########]",
        "[+#-###-###-####]",
        "[(###) ###-####]",
        "[###-###-####]",
        "[###.###.####]",
        "call [###-####]",
        "tel. [#### ######]",
        "phone: [##########]",
        "mobile [### ### ####]",
        "fax [##### ######]",
    ),
    "account": (
        "[################]",
        "[#### #### #### ####]",
        "[####-####-####-####]",
        "card [#### ###### #####]",
        "IBAN [^^## #### #### #### #### ##]",
        "[^^####################]",
        "account [##########]",
    ),
    "identifier": (
        "[###-##-####]",
        "SSN [#########]",
        "SSN: [###-##-####]",
        "passport [^########]",
    ),
    "device": (
        "[1##.##.#.1##]",
        "[##.1##.1##.##]",
        "[1##.1##.1##.1##]",
        "[##.##.##.##]",
        "[##.#.#.#]",
        "[%%:%%:%%:%%:%%:%%]",
        "[%%%%:%%%%:%%%:%%%%:%%:%%%%:%%%%:%%%%]",
        "[%%%%:%%%::%%%%:%%%:%%%%]",
    ),
    "name": (
        "Mr. [* *]",
        "Mrs. [* *]",
        "Ms. [* *]",
        "Dr. [* *]",
        "Prof. [* *]",
        "Mr [*]",
        "Mrs [*]",
        "Dr. [*]",
        "Ms. [* ^. *]",
        "my name is [* *]",
        "Name: [* *]",
        "Herr [* *]",
        "Frau [*]",
        "Mme [* *]",
        "Sr. [* *]",
    ),
    "address": (
        "[## * Street]",
        "[### * Avenue]",
        "[# * Road]",
        "[#### * Boulevard]",
        "[## * Lane]",
        "[#### * Street]",
        "[### * Road]",
        "[## * Avenue]",
        "[PO Box ####]",
    ),
}

NON_PII_TEMPLATES = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "######",
    "#,###",
    "#,###,###",
    "##.##",
    "$###.##",
    "(####)",
    "(#)",
    "+##",
    "####-####",
    "##-##",
    "####/####",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "##:##:##",
    "## * ####",
    "version #.#",
    "Version #.#.#",
    "v#.##.#",
    "page ###",
    "#### ####",
    "## ## ##",
    "## *",
    "### * *",
    "order ########",
    "^^-####",
    "ISBN ###-#-##-######-#",
    "~=##",
    "~.~",
    "https://~.~/~/####",
    "@~",
    "~-~",
    "~'~",
    "%" * 8,
    "%" * 32,
    '~ = "' + "%" * 40 + '"',
    "~=" + "%" * 18,
    "^^^^#^^^^^##^^^#^^^^",
    "^^^",
    "^",
    "^^^ ^^^ ^^^",
    "^~^",
    "**",
    "~*",
    "~^",
    "*^~^",
    "~^~^",
    "~ ~ ~ ~",
    "* ~",
    "~. *",
    "*. *.",
    "* * * *",
    "|",
    "* *",
    "* * *",
    "^^^ * * *",
    "*, * #.#.",
    "^^-^^",
    "^^ ^^-^^ #.#",
    "*-*",
    "~-~-~",
    "^^^-^^-^^",
    "(~)",
    "(^)",
    "*:",
    "is * *",
    "is *",
    "the name",
    "the street",
    "the road",
    "call ~",
    "account ~",
    "card ~",
    "phone ~",
    "box ~",
)

# The literal words also appear in the templates above, but are far more common in ordinary text.
FILLER_TEMPLATES = (*"~~~~~~~~~~~~*", "at", "is", "my", "a")

# Suffixes appended to each item: normal punctuation, or noise typical of scraped text.
PROSE_ENDINGS = ("", "", "", "", "", ",", ".", ".")
NOISE_ENDINGS = ("!!", ".!!", "***", ".###", ",&&&", ";", " |", " -")


def generate_training_examples(
    spark: SparkSession, lines: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of ``text`` and ``spans`` for ``fit_tagger``. Deterministic for a given seed."""
    rng = random.Random(seed)
    table = pa.Table.from_pylist([_generate_line(rng) for _ in range(lines)])
    return spark.createDataFrame(table, f"text string, spans {SPANS_SCHEMA}")


def _generate_line(rng: random.Random) -> dict:
    text, spans, ending = "", [], "."
    endings = PROSE_ENDINGS if rng.random() < 0.85 else NOISE_ENDINGS
    use_uppercase = rng.random() < 0.1
    for _ in range(rng.randint(1, 16)):
        random_value = rng.random()
        kind = rng.choice(list(PII_TEMPLATES))
        if random_value < 0.12:
            prefix, span, suffix = re.split(
                r"[\[\]]", _render_random_template(PII_TEMPLATES[kind], rng)
            )
            spans.append(
                {
                    "kind": kind,
                    "start": len(text + prefix),
                    "end": len(text + prefix + span),
                }
            )
            text += prefix + span + suffix
        elif random_value < 0.27:
            text += " ".join(
                [_render_random_template(NON_PII_TEMPLATES, rng)]
                * rng.choice((1,) * 9 + (5,))
            )
        else:
            word = _render_random_template(FILLER_TEMPLATES, rng)
            text += (
                word.upper()
                if use_uppercase
                else word.capitalize() if ending.startswith(".") else word
            )
        ending = rng.choice(endings)
        text += f"{ending} "
    return {"text": text.rstrip(), "spans": spans}


def _render_random_template(templates: tuple[str, ...], rng: random.Random) -> str:
    return "".join(_expand_symbol(symbol, rng) for symbol in rng.choice(templates))


def _expand_symbol(symbol: str, rng: random.Random) -> str:
    if symbol in "~*":
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return word if symbol == "~" else word.capitalize()
    return rng.choice(
        {"#": string.digits, "%": "0123456789abcdef", "^": string.ascii_uppercase}.get(
            symbol, symbol
        )
    )
