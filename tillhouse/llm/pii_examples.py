"""Generate synthetic PII training examples for an unlabelled corpus.

Random PII values and hard negatives (values that only resemble PII) are embedded in excerpts from the
corpus. No value is taken from a real person or account.
"""

import string
from collections.abc import Iterator, Sequence
from random import Random
from typing import NamedTuple

from tillhouse.llm.pii_features import HONORIFICS
from tillhouse.llm.pii_patterns import Span, extract_digits, iban_remainder, passes_luhn


class Example(NamedTuple):
    """A short line of text with all of its PII spans labelled."""

    text: str
    spans: list[Span]


class ValueFormat(NamedTuple):
    """Value templates (`layouts`) and prefixes (`leads`) for a PII type. `kind` is None for hard negatives."""

    kind: str | None
    layouts: str
    leads: str = ""


# In `layouts` and `leads`, "|" separates alternatives. These template placeholders expand to random values.
PLACEHOLDER_GENERATORS = {
    "#": lambda rng: rng.choice(string.digits),
    "~": lambda rng: rng.choice("0123456789abcdef"),
    "*": lambda rng: rng.choice(string.ascii_letters + string.digits),
    "^": lambda rng: rng.choice(string.ascii_uppercase),
    "&": lambda rng: str(rng.randrange(rng.choice((10, 100, 256, 256)))),
    "!": lambda rng: str(rng.randrange(256, rng.choice((1000, 10000)))),
    "<": lambda rng: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
    ">": lambda rng: "".join(
        rng.choices(string.ascii_lowercase, k=rng.randint(3, 9))
    ).title(),
}

STREET_SUFFIXES = ("Street", "Avenue", "Road", "Lane", "Drive", "Boulevard")
DIGEST_TEMPLATES = "|".join("~" * (length - 1) + "#" for length in (7, 32, 40, 64))

VALUE_FORMATS = (
    ValueFormat(
        "email",
        "<@<.com|<.<@<.org|<.##@<#.<.com|<##@<.net|<_<@<.<|>.>@<-<.de|<+<@<.co.uk|<@<.<.<",
        "||mail: ",
    ),
    ValueFormat(
        "email",
        "< [at] < [dot] com|<(at)<.org|<.< [at] <.com|< (at) < (dot) net|<[at]<[dot]<",
    ),
    ValueFormat("ip", "&.&.&.&", "|||IP |host "),
    ValueFormat(
        "ip",
        "2001:db8:~~~~:~~~~:~~~~:~~~:~~~~:~~~~|fe80::~~~~:~~~~:~~~~:~~~#|2###:~~~~:~~~::~~#",
    ),
    ValueFormat(
        "card",
        "4###############|################|5### #### #### ####|4###-####-####-####|37## ###### #####",
    ),
    ValueFormat(
        "phone",
        "+1 (###) ###-####|+## ## #### ####|+## ### #######|+###########|+1-###-###-####|+33 # ## ## ## ##",
    ),
    ValueFormat(
        "phone",
        "(###) ###-####|###-###-####|###.###.####|1-8##-###-####",
        "||call |phone: ",
    ),
    ValueFormat(
        "phone",
        "##########|0### #######|### ### ####|0## #### ####|###-####",
        "phone: |Tel. |call |fax |mobile ",
    ),
    ValueFormat("ssn", "###-##-####", "||SSN |SSN: |number "),
    ValueFormat(
        "iban",
        "DE00 #### #### #### #### ##|GB00 ^^^^ #### #### #### ##|NL00^^^^##########|ES00"
        + "#" * 20,
        "|IBAN ",
    ),
    ValueFormat(
        "secret",
        "|".join(["#" + "~" * 39, "~" * 31 + "#", "*" * 23 + "#", "*" * 39 + "#"]),
        'token = "|api_key=|secret: |key = \'|Bearer |token: |password = "|apikey: "|secret = "',
    ),
    ValueFormat(
        "secret", "<##|>####|*******#", 'password: |password = "|passwd=|pwd: '
    ),
    ValueFormat(
        "secret",
        "|".join(["ghp_#" + "*" * 35, "sk-#" + "*" * 31, "sk_live_#" + "*" * 23]),
    ),
    ValueFormat(
        "name",
        ">|> >|> >|> ^. >|> >->",
        "|".join([*(f"{title}. |{title} " for title in HONORIFICS), "name is |Name: "]),
    ),
    ValueFormat(
        "address",
        "|".join(f"{n} > {suffix}" for n in "&!" for suffix in STREET_SUFFIXES),
    ),
    ValueFormat(
        None,
        "#|##|###|####|#####|#.#|##.##|#,###|##%|$##.##|#st|##th|+#|-##|(#)|(####)|###,###,###|# #|## ###",
    ),
    ValueFormat(
        None,
        "20##-0#-1#|##/##/####|##.##.####|##:##|##:##:##|19##-20##|###-###|&-&|## > 20##|20##-0#-1# ##:##:##",
    ),
    ValueFormat(
        None,
        "#|#.#|#.#.#|v#.##|#.##.#-rc#",
        "version |Version |release |^^-^^ |License, Version |chapter ",
    ),
    ValueFormat(
        None,
        "&.!.&.&|!.&.&.&|&.&.&.!|&.&.!.&|!.!.!.!|&.&.&|##.####, -##.####|+# ###|+## ##",
    ),
    ValueFormat(
        None,
        "################|#### #### #### ####|####-####-####-####|978-#-###-#####-#|978##########",
    ),
    ValueFormat(
        None,
        "######|########|#########|##########|############|^^-####|^^^####",
        "||order |No. |id |item ",
    ),
    ValueFormat(None, DIGEST_TEMPLATES, '||commit |sha |checksum: |hash = "'),
    ValueFormat(
        None,
        "~~~~~~~#-~~~~-4~~~-~~~~-~~~~~~~~~~~~|<#|<##|^#|x##|utf-#|<_#|https://<.org/<?id=####|<#.<.com|0x~~~~",
    ),
    ValueFormat(None, "@<|< @ <|<@<|# @ $#.##|& >|& > >|! > <|& < <"),
)


def generate_examples(
    context_lines: Sequence[str], num_examples: int, seed: int = 0
) -> Iterator[Example]:
    """Yield examples of one to three synthetic values surrounded by words from `context_lines` or random words."""
    rng = Random(seed)
    for _ in range(num_examples):
        use_corpus = context_lines and rng.random() < 0.8
        context = (
            rng.choice(context_lines)
            if use_corpus
            else _fill_template("> < <, < <. > < < <", rng)
        )
        words, text, spans = context.split(), "", []
        for _ in range(rng.randint(1, 3)):
            value_format = rng.choice(VALUE_FORMATS)
            prefix = rng.choice(value_format.leads.split("|"))
            value = _value(value_format, rng)
            text += (
                "".join(
                    f"{word} "
                    for word in _sample_words(words, rng, least=rng.random() < 0.9)
                )
                + prefix
            )
            if value_format.kind:
                spans.append(Span(value_format.kind, len(text), len(text) + len(value)))
            suffix = (
                prefix[-1]
                if prefix.endswith(("'", '"'))
                else rng.choice(["", "", "", ".", ",", "!"])
            )
            text += f"{value}{suffix} "
        yield Example(text + " ".join(_sample_words(words, rng, least=0)), spans)


def _sample_words(words: list[str], rng: Random, least: int) -> list[str]:
    start = rng.randrange(len(words))
    return words[start : start + rng.randint(least, 4)]


def _fill_template(template: str, rng: Random) -> str:
    return "".join(
        PLACEHOLDER_GENERATORS[char](rng) if char in PLACEHOLDER_GENERATORS else char
        for char in template
    )


def _value(value_format: ValueFormat, rng: Random) -> str:
    """Generate a value whose checksum, if any, is valid for PII and invalid for a hard negative."""
    template = rng.choice(value_format.layouts.split("|"))
    while True:
        value = _fill_template(template, rng)
        if value_format.kind == "iban":
            return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
        is_card = len(digits := extract_digits(value)) >= 13 and passes_luhn(digits)
        if is_card == (value_format.kind == "card"):
            return value
