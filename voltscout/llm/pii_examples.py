"""Generate training examples for an unannotated corpus by injecting synthetic PII into its passages.

The corpus text provides negative examples. People are introduced with a context cue and then mentioned without
one, in the same sentence templates as places and products, so only the CRF's skip edges can distinguish them.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from voltscout.llm.tagger import Example

# Phrases that precede each entity kind, in English, French, German, Spanish and Portuguese.
CONTEXT_CUES = {
    "person": """Mr.|Mrs.|Ms.|Dr.|Prof.|We met Mr.|Ask Ms.|Dear|Dear Mr.|Dear Ms.|Dear Dr.|My name is|Name:|Signed by
        |Sincerely,|Regards,|The patient|Please contact|Monsieur|Madame|Je m'appelle|Herr|Frau|Ich heiße|El señor
        |La señora|Me llamo|O senhor|A senhora""",
    "address": "I live at|Address:|Send it to|They moved to|J'habite au|Ich wohne in der|Vivo en|Moro na",
    "telephone": "Call|Call me at|Phone:|Tel.|My phone number is|Mobile|Téléphone :|Telefon:|Teléfono:|Telefone:",
    "identifier": """SSN:|My SSN is|Social security number|Passport|My passport number is|Account number:|Passeport
        |Ausweis|DNI|CPF""",
    "thing": """We flew to|The river|Welcome to|It is made in|The capital is|The new|Released under the|Topic:
        |La ville de|Die Stadt|El río|A cidade de""",
    "figure": "It costs|Version|See page|On|Order|Total:|The sum is|There were|Seite|Prix :|Precio:",
}
# Prefixes and suffixes that can surround any entity kind.
NEUTRAL_PREFIXES = "|||We spoke about|It was|They like|We told|Nobody had heard of|Then|On parle de|Es geht um|Se habla de"
SENTENCE_ENDINGS = (
    ".",
    ".",
    ",",
    "",
    "!",
    " was late.",
    " is here.",
    " again.",
    " today.",
    ", thank you.",
    ", I think.",
)
# Common given names, recognizable without a context cue.
GIVEN_NAMES = """Ana Anna Antonio Barbara Carlos Carmen Daniel David Elizabeth Emma Francisco Hans James Jane Jean
    Jennifer John José João Juan Julia Klaus Laura Linda Lucía Luis Maria Marie Mary Michael Michel Patricia Paul
    Pedro Peter Pierre Robert Sarah Sophie Susan Thomas Ursula William""".split()
# Template slots: # is a digit, ? an uppercase letter and * a synthetic name.
VALUE_TEMPLATES = {
    "person": "*|* *|* *",
    "address": """## * Street|### * Avenue|# * Road|#### * Lane|## rue *|# avenue *|* Straße ##|* Weg #|Calle * ##
        |Rua * ###|Avenida * ####""",
    "telephone": "###-###-####|### ### ####|###.###.####|0# ## ## ## ##|0### #######|## #####-####",
    "identifier": "###-##-####|###.###.###-##|?########|########?|##########|################|#### #### #### ####",
    "thing": "*|*|* *|* *|* * *|???",
    "figure": "#|##|###|####|#####|#.#|#.#.#|##.##|#,###|#,###,###|####-##-##|##/##/####|####-####|##:##|?#|### ###",
}
PII_KINDS = ("person", "address", "telephone", "identifier")


def generate_synthetic_examples(
    corpus: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples by cycling through ``corpus``. If it is empty, only synthetic phrases are used."""
    rng = random.Random(seed)
    passages = [*corpus, *[""] * (len(corpus) // 4 + 1)]
    rng.shuffle(passages)
    return [_generate_example(passages[i % len(passages)], rng) for i in range(count)]


def _generate_example(passage: str, rng: random.Random) -> Example:
    kinds = (
        ("person", "thing", "thing", *rng.sample(list(VALUE_TEMPLATES), 2))
        if rng.random() < 0.8
        else ()
    )
    phrases = [
        (prefix, kind, value)
        for kind in kinds
        for prefix, value in _mentions(kind, rng)
    ]
    sentences = [
        (sentence, "", "") for sentence in re.split(r"(?<=[.!?]) ", passage) if sentence
    ]
    # Hard negatives: one-word sentences teach that a known title signals a name, not just any short word and a period.
    if rng.random() < 0.3:
        phrases.insert(
            0,
            (
                f"{_generate_slot_value('*', rng)}.",
                "thing",
                _generate_slot_value("*", rng),
            ),
        )
    sources = [iter(phrases)] * len(phrases) + [iter(sentences)] * len(sentences)
    rng.shuffle(sources)
    text, spans = "", []
    for prefix, kind, value in map(next, sources):
        text += f"{prefix} {value}".strip()
        if kind in PII_KINDS:
            spans.append((kind, len(text) - len(value), len(text)))
        ending = (
            rng.choice(
                [
                    *SENTENCE_ENDINGS,
                    *[f" {_generate_slot_value('*', rng).lower()}."] * 4,
                ]
            )
            if kind
            else text[-1:]
        )
        text += ending * bool(kind) + (
            rng.choice("  \n") if ending.endswith((".", "!", "?")) else "\n"
        )
    return text, spans


def _mentions(kind: str, rng: random.Random) -> list[tuple[str, str]]:
    """Generate (prefix, value) pairs for one entity: an introduction and zero or more repeat mentions."""
    value = re.sub(
        r"[#?*]",
        lambda match: _generate_slot_value(match[0], rng),
        _choose_alternative(VALUE_TEMPLATES[kind], rng),
    )
    cue_optional = (
        kind in ("address", "thing", "figure") or kind != "person" and len(value) > 10
    )
    if kind == "person" and rng.random() < 0.4:
        value = f"{rng.choice(GIVEN_NAMES)} {value.split()[0]}"
        cue_optional = True
    mentions = [
        (
            _choose_alternative(
                (
                    NEUTRAL_PREFIXES
                    if cue_optional and rng.random() < 0.6
                    else CONTEXT_CUES[kind]
                ),
                rng,
            ),
            value,
        )
    ]
    for _ in range(
        rng.choice([0, 0, 1, 1, 2, 4])
        if kind in ("person", "thing")
        else rng.choice([0, 0, 1])
    ):
        variant = (
            rng.choice([value, value.split()[-1]])
            if kind in ("person", "thing")
            else value
        )
        mentions.append(
            (
                _choose_alternative(NEUTRAL_PREFIXES, rng),
                variant.upper() if rng.random() < 0.1 else variant,
            )
        )
    if rng.random() < 0.2:
        rng.shuffle(mentions)
    return mentions


def _choose_alternative(choices: str, rng: random.Random) -> str:
    return rng.choice(choices.split("|")).strip()


def _generate_slot_value(slot: str, rng: random.Random) -> str:
    if slot != "*":
        return rng.choice(string.digits if slot == "#" else string.ascii_uppercase)
    return "".join(
        rng.choice("bdfgklmnprstvz") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    ).title()
