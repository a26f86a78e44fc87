"""Generate training examples for an unlabelled corpus by injecting synthetic PII into its text.

All names, numbers and secrets are randomly generated, not taken from real people. Hard negatives
that resemble PII, such as versions, prices, order numbers and headings, are also injected.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from threadloom.llm.corpus import ROW_KEY, select_keyed_texts
from threadloom.llm.pii_features import LEXICON, MAX_ENTITY_TOKENS
from threadloom.llm.pii_patterns import luhn_sum

# Template syntax: # is any digit, % a nonzero digit, {x} a random value, and <...> the entity span.
_ENTITY_TEMPLATES = {
    "email": [
        "<{word}.{word}@{word}.com>",
        "<{word}.##@{word}#.{word}.org>",
        "<{word}#@{word}.net>",
        "<{word} [at] {word} [dot] com>",
        "<{word} (at) {word} (dot) org>",
    ],
    "ip": ["<{byte}.{byte}.{byte}.{byte}>"],
    "card": ["<{card}>"],
    "phone": [
        "<+1 (###) ###-####>",
        "<+## ## #### ####>",
        "<(%##) ###-####>",
        "<%##-###-####>",
        "{calling} <%##.###.####>",
        "{calling}: <0## ### ####>",
        "{calling}: <0##########>",
    ],
    "name": [
        "<{given} {Word}>",
        "{title}. <{Word}>",
        "{title} <{Word}>",
        "{title}. <{given} {Word}>",
        "name is <{Word} {Word}>",
        "Name: <{given} {Word}>",
        "{naming} <{Word} {Word}>",
    ],
    "address": [
        "<{number} {Word} {street}>",
        "<{number} {Word} {Word} {street}>",
        "<{number} {Word} {street}, {Word}, {AA} #####>",
    ],
    "birth_date": ["born on <{date}>", "{birth}: <{date}>", "{birth} <{date}>"],
    "national_id": ["<###-##-####>", "SSN: <###-##-####>"],
    "account": ["<{AA}## #### #### #### #### ##>", "IBAN <{AA}####################>"],
    "secret": [
        '{secret} = "<{hex}>"',
        '{secret} = "<{random}>"',
        "{secret}: <{random}>",
        "api_key=<{hex}>",
        "{secret}=<{random}>",
    ],
}
_HARD_NEGATIVE_TEMPLATES = [
    "version %.#",
    "Version %.#.",
    "version %.",
    "v%.##.#",
    "{AA} {AA}-{AA} %.#.",
    "{number}",
    "in 19##",
    "on {date}",
    "{date}",
    "$%#.##",
    "%,###,###",
    "at %:##",
    "page {number}",
    "order {non_card}",
    "{non_card}",
    "commit {hex}",
    "ISBN 978-#-####-####-#",
    "19##-20##",
    "{byte}.{byte}.{over}.{byte}",
    "{over}.{byte}.{byte}.{over}",
    "%.#.#",
    "+%#",
    "@{word}",
    "{secret} {word}",
    "{naming} {word}",
    "{Word} {Word}",
    "{number} {Word}",
    "{calling} {word}",
    "{word}. {Word} {word}",
    "{AA} {AA} {AA}",
    "{Word} {Word} {Word}",
    "#########",
    "{word}@{word}",
    "{Heading}",
    "{HEADING}",
    "{echo}",
]
_DATE_TEMPLATES = [
    "19##-0%-1#",
    "%/1#/19##",
    "2#.0%.19##",
    "% {month} 19##",
    "{month} 1#, 200#",
]
_FILLER_WORDS = (
    "The report was sent to them, and it is here. Please read this first.".split()
)
_CONTEXT_WORDS = 4

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_EXAMPLES_SCHEMA = pa.schema({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate about ``n_examples`` (text, spans) rows, one per document sampled by hash.

    If the corpus has fewer documents than that, each one produces multiple examples.
    """
    n_docs = max(1, docs.count())
    hash_bucket = F.pmod(F.xxhash64(*ROW_KEY, F.lit(seed)), F.lit(n_docs))
    sampled_df = select_keyed_texts(docs).where(hash_bucket < n_examples).distinct()
    examples_per_doc = math.ceil(n_examples / n_docs)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = []
            for doc in batch.to_pylist():
                rng = Random(f"{seed} {doc['id']} {doc['version']}")
                words = doc["data"].decode(errors="replace").split()
                examples += [make_example(words, rng) for _ in range(examples_per_doc)]
            yield pa.RecordBatch.from_pylist(examples, _EXAMPLES_SCHEMA)

    return sampled_df.mapInArrow(generate_batches, from_arrow_schema(_EXAMPLES_SCHEMA))


def make_example(words: list[str], rng: Random) -> dict:
    """Build an example with an entity or hard negative, surrounded by context from ``words``."""

    def sample_context(min_words: int) -> list[str]:
        pos = rng.randrange(len(words) or 1)
        n = rng.randint(min_words, _CONTEXT_WORDS)
        context = [
            w
            for w in words[pos : pos + n]
            if len(w) < 30 and not re.search("[0-9@=<>]", w)
        ]
        return context or rng.sample(_FILLER_WORDS, n)

    kind = rng.choice(list(_ENTITY_TEMPLATES))
    is_entity = rng.random() < 0.6
    vocab = re.findall(
        r"[a-z]{2,}", " ".join(sample_context(3) + sample_context(3))
    ) or ["sample"]
    snippet = _fill_template(
        rng.choice(_ENTITY_TEMPLATES[kind] if is_entity else _HARD_NEGATIVE_TEMPLATES),
        vocab,
        rng,
    )
    before = " ".join(sample_context(0)) + rng.choice("    \n")
    after = " ".join(sample_context(0))
    ending = rng.choice(["", "", "", ",", ".", "!", "*"])
    text = f"{before}{snippet}{ending} {after.capitalize() if ending == '.' else after}"
    span = {"kind": kind, "start": text.find("<"), "end": text.find(">") - 1}
    return {"text": re.sub("[<>]", "", text), "spans": [span] if is_entity else []}


def _fill_template(template: str, words: list[str], rng: Random) -> str:
    def make_string(alphabet: str, n: int) -> str:
        return "".join(rng.choices(alphabet, k=n))

    def make_card_number(checksum: int) -> str:
        body = make_string(string.digits, rng.choice([12, 14, 15, 15, 15]))
        number = body + str((checksum - luhn_sum(body + "0")) % 10)
        return rng.choice(["", "", " ", "-"]).join(re.findall(".{1,4}", number))

    def make_heading() -> str:
        """Build a hard negative so long capitalised phrases aren't tagged as names or addresses."""
        sampled_words = rng.choices(words, k=rng.randint(4, MAX_ENTITY_TOKENS))
        return " ".join(word + rng.choice(["", "", "", ","]) for word in sampled_words)

    def repeat_lexicon_word() -> str:
        """Build a hard negative so a repeated lexicon word isn't tagged as an entity."""
        word = rng.choice(rng.choice(list(LEXICON.values())))
        cased_word = rng.choice([word, word.lower()])
        return " ".join([cased_word] * rng.randint(4, MAX_ENTITY_TOKENS))

    generators = {
        "#": lambda: make_string(string.digits, 1),
        "%": lambda: make_string(string.digits[1:], 1),
        "word": lambda: rng.choice(words),
        "Word": lambda: rng.choice(words).capitalize(),
        "Heading": lambda: make_heading().title(),
        "HEADING": lambda: make_heading().upper(),
        "echo": repeat_lexicon_word,
        "AA": lambda: make_string(string.ascii_uppercase, 2),
        "byte": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "over": lambda: str(rng.randrange(256, 1000)),
        "number": lambda: str(rng.randrange(1, 10 ** rng.randint(1, 4))),
        "date": lambda: _fill_template(rng.choice(_DATE_TEMPLATES), words, rng),
        "hex": lambda: make_string(
            rng.choice(["0123456789abcdef", "0123456789ABCDEF"]), 40
        ),
        "random": lambda: make_string(
            string.ascii_letters + 3 * string.digits, rng.randint(8, 48)
        ),
        "card": lambda: make_card_number(0),
        "non_card": lambda: make_card_number(rng.randint(1, 9)),
    }

    def fill_placeholder(match: re.Match) -> str:
        name = match[0].strip("{}")
        return rng.choice(LEXICON[name]) if name in LEXICON else generators[name]()

    return re.sub(r"[#%]|\{\w+\}", fill_placeholder, template)
