"""A small synthetic training set for the PII tagger, for users without labelled data of their own.

All names, numbers and keys are generated from templates. The tagger only sees word shapes and cue classes, so the
surrounding words can be random letters, as long as their shapes resemble prose, headlines and noise.
"""

import base64
import random
import string

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.pii_patterns import Span
from tillstream.llm.word_shapes import CUES

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Templates for each kind, with the PII span delimited by pipes. # is a digit and ^ an uppercase letter. Placeholders
# in braces name a generated value or a cue class; a capitalised placeholder produces a capitalised word.
_PII_TEMPLATES = {
    "name": [
        "{Title}. |{Word} {Word}|",
        "{Title} |{Word}|",
        "{Title}. |{Given_name} {Word}|",
        "{Greeting} |{Word} {Word}|",
        "{Greeting}: |{Word} {Word}|",
        "my name is |{Word} {Word}|",
        "|{Given_name} {Word}|",
        "|{Given_name} ^. {Word}|",
    ],
    "address": [
        "|## {Word} {Street}|",
        "|#### {Word} {Street}|",
        "|### {Word} {Word} {Street}|",
        "|# {Word} {Street}|",
    ],
    "local_phone": [
        "|(###) ###-####|",
        "|###-###-####|",
        "|###.###.####|",
        "{Phone}: |### ### ####|",
        "{phone} |###-####|",
        "{Phone}. |#### #######|",
    ],
    "account": [
        "|###-##-####|",
        "|################|",
        "|####-####-####-####|",
        "|^^####################|",
        "|^^## #### #### #### #### ##|",
        "{Account}: |#########|",
        "{account} number |^########|",
    ],
    "secret": [
        '{secret} = "|{hex}|"',
        '{secret} = "|{key}|"',
        "{secret}: |{key}|",
        "{Secret} |{hex}|",
        "{Secret}: |{word}##{Word}|",
        "|^^^^{base32}|",
        "{word} |^^^^{base32}|",
        "|{word}_{key}{key}|",
    ],
}

# Hard negatives: templates that resemble PII but are not.
_NON_PII_TEMPLATES = """{Word} {Word} {Word}; {Word} {Word}, {Word} #.#; version #; ^^ ^^-^^ #.#; ####-##-##; ##/##/####; ##:##;
    in ####; ####-####; (####); #,###,###; $##.##; ##%; #.#.#; ###; ######; ## {Word} ####; ### {word};
    ## {Word} {Word}; # ## ### ## #; #.######; {word} = ##; {word} = "{word}"; {word} {hex}; {word}#; ^#; |; =; -;
    {title} {word}; {greeting} {word}; {Greeting} {word}; {given_name} {word}; {street}; {Street}; {Word}. {Street}.;
    {Word} {street}; {phone} {word}; {Phone} {word}; {account} {word}; {secret} {word}; {Secret} {Word};
    {secret} = {word}"""


def create_seed_examples(
    spark: SparkSession, count: int = 2400, seed: int = 0
) -> DataFrame:
    """Return ``count`` short synthetic texts labelled with their PII spans. Half contain no PII."""
    return spark.createDataFrame(
        generate_synthetic_examples(count, seed), LABELLED_SCHEMA
    )


def generate_synthetic_examples(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    dice = random.Random(seed)
    return [_generate_example(dice, personal=i % 2 == 0) for i in range(count)]


def _generate_example(dice: random.Random, personal: bool) -> tuple[str, list[Span]]:
    left_context = _random_filler_text(dice)
    right_context = (
        dice.choice(["", "", "", ",", ".", ".", "!", ")"])
        + " "
        + _random_filler_text(dice)
    )
    if not personal:
        return (
            f"{left_context} {dice.choice([_random_filler_text, _random_filler_text, _random_same_shape_words])(dice)}{right_context}",
            [],
        )
    kind = dice.choice(list(_PII_TEMPLATES))
    prefix, value, suffix = (
        _fill_template(part, dice)
        for part in dice.choice(_PII_TEMPLATES[kind]).split("|")
    )
    prefix = f"{left_context} {prefix}"
    return prefix + value + suffix + right_context, [
        Span(kind, len(prefix), len(prefix) + len(value))
    ]


def _random_filler_text(dice: random.Random) -> str:
    """Generate a few filler words, usually styled as prose and sometimes as a headline, short sentences or noise."""
    case_fns = dice.choice(
        [[str.lower] * 5 + [str.title]] * 6 + [[str.title], [str.upper]]
    )
    punctuation_choices = dice.choice([[""] * 6 + [",", "."]] * 3 + [["", "."]])
    noise = dice.choice([[""]] * 3 + [list(string.punctuation)])
    words, punctuation = [], ""
    for _ in range(dice.randint(0, 6)):
        case_fn = str.title if punctuation == "." else dice.choice(case_fns)
        punctuation = dice.choice(punctuation_choices)
        words.append(case_fn(_letters(dice)) + punctuation + dice.choice(noise))
    if len(words) > 1 and dice.random() < 0.6:
        words.insert(
            dice.randrange(1, len(words)),
            _fill_template(dice.choice(_NON_PII_TEMPLATES.split(";")).strip(), dice),
        )
    return " ".join(words)


def _random_same_shape_words(dice: random.Random) -> str:
    """Generate a list-like run of same-shape words, so the tagger learns that a long run alone is not PII."""
    template = dice.choice(
        ["{Word}", "{Word}", "^.", "^^^", "####", "#" * dice.randint(1, 5)]
    )
    punctuation = dice.choice(["", "", ".", ","])
    return " ".join(
        _fill_template(template, dice) + punctuation for _ in range(dice.randint(6, 30))
    )


def _letters(dice: random.Random) -> str:
    return "".join(dice.choices(string.ascii_lowercase, k=dice.randint(1, 9)))


def _fill_template(template: str, dice: random.Random) -> str:
    def generate_value(placeholder: str) -> str:
        if placeholder == "hex":
            return "".join(
                dice.choices("0123456789abcdef", k=dice.choice([32, 40, 64]))
            )
        if placeholder == "base32":
            return base64.b32encode(dice.randbytes(10)).decode()
        if placeholder == "key":
            alphabet = (
                dice.choice([string.ascii_letters, string.ascii_uppercase])
                + string.digits
            )
            return "".join(
                dice.choices(alphabet, k=dice.randint(12, 48))
            ) + dice.choice(string.digits)
        word = (
            _letters(dice) + _letters(dice)
            if placeholder.lower() == "word"
            else dice.choice(CUES[placeholder.lower()])
        )
        return word.capitalize() if placeholder[0].isupper() else word

    alphabets, parts = {"#": string.digits, "^": string.ascii_uppercase}, []
    for literal, placeholder, _, _ in string.Formatter().parse(template):
        parts += [
            dice.choice(alphabets.get(character, character)) for character in literal
        ]
        parts += [generate_value(placeholder)] if placeholder else []
    return "".join(parts)
