"""A small synthetic training set for the default PII tagger.

All names, addresses and numbers are fictitious. Each phrase template is filled several times with
random values, with or without surrounding words. Slots listed in `KINDS` are PII, and the others
are similar-looking negatives. Slots ending in `_cued` have formats that only count as PII when
preceded by a cue word.
"""

import random
import re

from tillroll.llm.spans import Span

KINDS = ("name", "address", "birthdate", "idnumber", "telephone", "account", "device")

# The pattern that a span of each kind must match, regardless of its context.
PLAUSIBILITY_PATTERNS = {
    "name": r"(?:\p{Lu}[\p{L}\p{M}'’-]+ (?:\p{Lu}\. )?){0,3}\p{Lu}[\p{L}\p{M}'’-]*\p{Ll}",
    "address": r"\d+(?: \p{L}[\p{L}\p{M}'’-]*){2,5}|(?:\p{L}[\p{L}\p{M}'’-]* ){1,4}\d+",
    "birthdate": r"\d+[./-]\d+[./-]\d+|\d+ \p{L}+,? \d{4}|\p{L}+ \d+,? \d{4}",
    "idnumber": r"(?:[A-Z-]*\d){6,}[A-Z]*",
    "telephone": r"(?:[ ().+-]{0,2}\d){7,15}",
    "account": r"(?:[A-Z -]*\d){8,34}",
    "device": r"(?i)[0-9a-f]+(?::[0-9a-f]*){3,7}",
}

_EXAMPLES_PER_TEMPLATE = 16
_NUM_PLAIN_LINES = 400
_NUM_HARD_NEGATIVE_LINES = 400
_NUM_CODE_LINES = 200

# Semicolon-separated value templates for each slot. `#` is a digit, `^` an uppercase letter, `@` a
# hex digit and `~` a capitalized word.
_VALUE_TEMPLATES = {
    "name": "~ ~; ~ ~; ~ ~; ~; ~ ^. ~; ~ ~-~; ~ Mc~; ~ O'~",
    "address": (
        "### ~ Street; ## ~ Road; #### ~ ~ Avenue; # ~ Lane; ## ~ ~ Boulevard; ~straße ##; ~weg #; "
        "## rue ~; # rue ~ ~; Calle ~ ##; Avenida ~ ~ ###"
    ),
    "birthdate": "##/##/19##; 19##-##-##; ##.##.19##; ## March 19##; # May 19##; July ##, 19##",
    "idnumber": "###-##-####",
    "idnumber_cued": "^#######; ^^######; ########^; #########; ^##^##^##",
    "telephone": "(###) ###-####; ###-###-####; ###.###.####; +# (###) ###-####",
    "telephone_cued": "0## #### ####; 0## #######; 0#### ######; 0# ## ## ## ##; ###-####",
    "account": (
        "################; ####-####-####-####; #### #### #### ####; ^^####################; "
        "^^## #### #### #### #### ##; ^^## ^^^^ #### #### ##"
    ),
    "account_cued": "########; ##########; ############",
    "device": "@@:@@:@@:@@:@@:@@; 2001:db8:@@@@::@@@:@@@@; 2001:db8:@@:@:@@@@:@@@:@@@@:@",
    "date": "##/##/20##; 20##-##-##; ##.##.20##; ## March 20##; # May 20##; July ##, 20##",
    "heading": "~; ~ ~; ~ ~ ~; ~ ~ ~ ~ ~ ~; ^^^ ^^^^^; ~. ~. ~; ~, ~ ^; ~ de la ~; Mc~ ~; ~ ~ ~-~",
    "number": "#; ##; ###; ####; #####; #######; ########; #.#; #,###; ##.##; ##%; ### ###",
    "code": "#.#.#; #.#.#.#; ^^-^^; ####-####; ##-##; ###-#-##-######-#; ##:##; ##:##:##; ^#######",
    "reference": "################; ########; ############; ^^######; ###-#######",
}
_PLACEHOLDER_VALUES = {
    "#": "0123456789",
    "^": "BCDEFGHK",
    "@": "0123456789abcdef",
    "~": ["Alder", "Brook", "Linden", "Marsh"],
}

_PHRASE_TEMPLATES = """\
Mr. {name} has signed
a letter to Mrs. {name}.
ask Dr. {name}, who knows
Ms {name} and her team
Frau {name} hat geschrieben
Madame {name} est absente
Sra. {name} no está
Dear {name},
my name is {name} and I write
her name is {name}, a teacher
his name was {name}.
Name: {name}
Patient: {name}
you may contact {name} about it
a report written by {name} in haste
Yours sincerely, {name}
she lives at {address}.
send it to {address}, please
Address: {address}
from {address} to the station
er wohnt in der {address} mit ihr
{address}
he was born on {birthdate} in {heading}
born {birthdate}.
a girl, born {birthdate}, and her twin
Date of birth: {birthdate}
DOB {birthdate}
SSN: {idnumber}
the number {idnumber} is on file
{idnumber}
Ausweis: {idnumber_cued}
her passport {idnumber_cued} has expired
with passport number {idnumber_cued}.
call {telephone} after noon
Phone: {telephone}
{telephone}
reach me at {telephone}.
call {telephone_cued} after noon
Phone: {telephone_cued}
Tel. {telephone_cued}
the fax number {telephone_cued}.
paid from {account} last week
IBAN {account}.
{account}
{telephone} {account}
{account} {telephone}
{code} {account} {code}
Konto: {account_cued}
from account number {account_cued} at the bank
{device}
seen at {device}, twice
the host {device} is up
{heading} | {account} | {telephone} | {idnumber} | {number}
published on {date} in {heading}
Date of issue: {date}
since {date}.
a report, dated {date}, and its annex
it was signed on {date} at {heading}
he was born in {heading}
{heading}
a visit to {heading} and {heading}.
{heading} is {heading}, they say
a town by {heading} and the sea
the name of the river is {heading}
it is dear to {heading}
Dear Sir or Madam,
Dear Team,
Dear Customer {heading},
we lost contact. {heading} went on
in contact with {heading}
go and see a doctor, {heading} said
they call it {heading}
the street was empty
{heading} Street is closed
a long drive to {heading}
{number} {heading} were sold
about {number} of {number} came.
Copyright {number} {heading}. All rights reserved.
Chapter {number}. {heading}
licensed under {heading} {code} {number}.
version {code}, order {number}
your order {reference} is ready
Invoice: {reference}
under serial number {reference} in the list
{number} {number} {number}
# # ## ## #### {number}
See {heading} for more
in 19## 19## and 20##
{heading} | {heading} | {number} | {code}
""".splitlines()

_PLAIN_WORDS = (
    "the of and a to in is was at on for that with river garden window morning market, paper "
    "table. summer, bridge. harbour orchard meadow castle valley forest It The A | NOW!! sale*** "
    "Yes. No, Then Later, Fine. Paris I"
).split()

_CODE_WORDS = (
    "= == != -> >>> --- + f() x[i] (#,) a_b ~: (~) {number} {number}, {code}".split()
)

# Cues that are also common words and do not indicate PII on their own.
_HARD_NEGATIVE_CUES = (
    "by st street road drive rue doctor miss dear hello team regards "
    "contact patient signed name born né may call tel card passport order number"
).split()


def generate_labelled_examples() -> list[tuple[str, list[Span]]]:
    """Generate lines of text labelled with their PII spans. The output is deterministic."""
    rng = random.Random(0)
    plain_lines = (
        " ".join(rng.choices(_PLAIN_WORDS, k=6)) for _ in range(_NUM_PLAIN_LINES)
    )
    code_lines = (
        " ".join(rng.choices(_CODE_WORDS, k=i % 6 + 1)) for i in range(_NUM_CODE_LINES)
    )
    phrases = [*_PHRASE_TEMPLATES * _EXAMPLES_PER_TEMPLATE, *plain_lines, *code_lines]
    examples = [_filled(_add_random_context(phrase, rng), rng) for phrase in phrases]
    return examples + [
        (_generate_hard_negative(rng), []) for _ in range(_NUM_HARD_NEGATIVE_LINES)
    ]


def _generate_hard_negative(rng: random.Random) -> str:
    """Generate a line of short sentences with cue words but no PII."""
    words = [*rng.sample(_HARD_NEGATIVE_CUES, 2), "the", "garden"]
    sentences = []
    for _ in range(3):
        separator = rng.choice([" ", " ", ", "])
        sentence = separator.join(rng.choices(words, k=rng.randint(1, 4)))
        sentences.append(sentence.capitalize() + rng.choice("....!?"))
    line = " ".join(sentences)
    return rng.choice([line, line, line, line, line.upper(), line.replace(" ", " | ")])


def _add_random_context(phrase: str, rng: random.Random) -> str:
    before, after = (
        rng.choices(_PLAIN_WORDS, k=rng.choice([0, 1, 3, 5])) for _ in range(2)
    )
    if phrase.endswith("{name}"):
        after = [word.lower() for word in after]
    return " ".join([*before, phrase, *after])


def _filled(phrase: str, rng: random.Random) -> tuple[str, list[Span]]:
    def fill_placeholders(template: str) -> str:
        return re.sub(
            "[#^@~]", lambda match: rng.choice(_PLACEHOLDER_VALUES[match[0]]), template
        )

    text, spans = "", []
    for i, part in enumerate(re.split(r"\{(\w+)\}", phrase)):
        is_slot = i % 2 == 1
        kind = part.removesuffix("_cued")
        value = fill_placeholders(
            rng.choice(_VALUE_TEMPLATES[part].split("; ")) if is_slot else part
        )
        if is_slot and kind in KINDS:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value
    return text, spans
