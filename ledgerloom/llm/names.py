"""Reference data for personal names: common given names, titles and per-script alphabets."""

import unicodedata

FEMALE = "female_name"
MALE = "male_name"
EITHER = "given_name"

# Common given names that aren't also ordinary words, by script and gender.
GIVEN_NAMES = {
    ("LATIN", FEMALE): (
        "aisha alice amanda anna barbara camille carmen charlotte claudia elena elizabeth emily"
        " emma fatima francesca gabriela hannah helga isabel jane jennifer jessica julia karen"
        " katharina laura linda lisa lucia margaret maria marie mary monika nancy nathalie olivia"
        " patricia priya sabine sarah sofia sophie susan thandiwe ursula"
    ).split(),
    ("LATIN", MALE): (
        "ahmed alejandro andrew anthony antonio carlos charles christopher daniel david diego"
        " françois george giovanni hans jacques james javier john jorge josé joseph juan jürgen"
        " kevin klaus luis manuel matthew michael miguel mohammed nicolas pablo paul pedro peter"
        " philippe pierre rahul richard robert sipho stefan thomas william wolfgang"
    ).split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "анна дарья екатерина елена ирина мария наталья ольга татьяна".split(),
    (
        "CYRILLIC",
        MALE,
    ): "александр алексей андрей владимир дмитрий иван михаил сергей".split(),
    ("GREEK", FEMALE): "αικατερίνη βασιλική δήμητρα ελένη ιωάννα μαρία".split(),
    ("GREEK", MALE): "γεώργιος γιώργος δημήτρης ιωάννης κώστας νίκος".split(),
}

# Honorifics, mapped to the gender they imply for the given name that follows.
TITLES = {
    **dict.fromkeys(
        "mrs ms frau madame mme mlle señora sra госпожа κυρία".split(), FEMALE
    ),
    **dict.fromkeys("mr herr monsieur señor sr господин κύριος".split(), MALE),
    **dict.fromkeys("dr prof".split(), EITHER),
}

# Gendered surname suffixes, longest first. Surrogate names preserve them.
SURNAME_ENDINGS = "ская ский ова ева ина ska ski ová ов ев ин ος ου ης".split()

# Consonants and vowels used to generate synthetic names and words.
ALPHABETS = {
    "LATIN": ("bcdfghjklmnprstvwz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстфхш", "аеиоу"),
    "GREEK": ("βγδζθκλμνπρτφχ", "αεηιο"),
}

# Suffixes for synthetic given names, by script and gender.
GIVEN_NAME_ENDINGS = {
    "LATIN": {FEMALE: "ina", MALE: "ando", EITHER: "en"},
    "CYRILLIC": {FEMALE: "ина", MALE: "ий", EITHER: "я"},
    "GREEK": {FEMALE: "ινα", MALE: "ος", EITHER: "ι"},
}

GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}


def get_unicode_script(letter: str) -> str:
    """Return the first word of a character's Unicode name, such as LATIN, CYRILLIC or CJK."""
    return unicodedata.name(letter, "UNKNOWN").split()[0]
