"""Common person names by script and gender, plus the components used to generate synthetic names."""

from dataclasses import dataclass
from unicodedata import name as unicode_name

from cardwatch.session import pickle_module_by_value

FEMALE = "female"
MALE = "male"
FAMILY = "family"
FEMALE_FAMILY = "female family"


@dataclass(frozen=True)
class NameLexicon:
    """Lowercase names and typical endings by style for one script, plus its basic consonants and vowels."""

    names: dict[str, str]
    endings: dict[str, str]
    consonants: str
    vowels: str


LEXICONS = {
    "LATIN": NameLexicon(
        names={
            FEMALE: """alice amanda ana angela anna barbara camille carmen carol catherine charlotte chloé claire
                claudia elena elizabeth emily emma fatima francesca giulia hannah helen isabel isabelle jane jennifer
                jessica julia karen katarzyna laura linda lisa lucía margaret maria marie mary maría michelle monika
                nancy nathalie olivia patricia petra priya rachel rebecca sabine sandra sarah sofia sophie susan""",
            MALE: """ahmed alejandro alexander andreas andrew anthony antonio brian carlos charles christopher daniel
                david diego edward françois george giovanni hans jacques james javier john jorge joseph josé juan jürgen
                kevin klaus luca luis manuel marco matthew michael michel miguel mohammed nicolas pablo paul peter
                philippe pierre piotr rahul richard robert stefan steven thomas william wolfgang""",
            FAMILY: """anderson becker bernard bianchi clarke davis dubois durand evans fernández fischer garcía gómez
                harris hoffmann jackson johnson jones lefebvre lewis lópez martínez meyer miller moreau müller nowak
                patel pérez robinson rodríguez rossi sánchez schmidt schneider smith taylor thompson wagner weber""",
            FEMALE_FAMILY: "dvořáková ivanova kamińska kowalska nováková petrova wiśniewska zielińska",
        },
        endings={
            FEMALE: "na lia tte ra",
            MALE: "rd no mus rt",
            FAMILY: "son ley mann rez",
            FEMALE_FAMILY: "ska ová ova",
        },
        consonants="bdfghklmnprstv",
        vowels="aeiou",
    ),
    "CYRILLIC": NameLexicon(
        names={
            FEMALE: """александра анастасия анна валентина галина дарья екатерина елена ирина ксения людмила марина
                мария наталья оксана ольга светлана татьяна юлия""",
            MALE: """александр алексей андрей борис василий виктор владимир дмитрий евгений иван игорь максим михаил
                николай олег павел пётр сергей юрий""",
            FAMILY: "васильев волков иванов козлов кузнецов лебедев морозов новиков петров попов смирнов соколов",
            FEMALE_FAMILY: "васильева волкова иванова козлова кузнецова лебедева морозова петрова смирнова соколова",
        },
        endings={
            FEMALE: "на лия ра",
            MALE: "слав мир дим",
            FAMILY: "ков нев лин",
            FEMALE_FAMILY: "ова ева ина ская",
        },
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
    ),
    "GREEK": NameLexicon(
        names={
            FEMALE: "αικατερίνη αναστασία βασιλική γεωργία δήμητρα ειρήνη ελένη ιωάννα μαρία σοφία",
            MALE: "αθανάσιος βασίλης γιάννης γιώργος δημήτρης κώστας μιχάλης νίκος παναγιώτης χρήστος",
            FAMILY: "βλάχος καραγιάννης μακρής παπαδάκης παπαδόπουλος παππάς",
            FEMALE_FAMILY: "βλάχου καραγιάννη μακρή παπαδάκη παπαδοπούλου παππά",
        },
        endings={
            FEMALE: "νία λίνα",
            MALE: "νός κλής",
            FAMILY: "δάκης νίδης",
            FEMALE_FAMILY: "πούλου δάκη νίδου",
        },
        consonants="βγδκλμνπρστ",
        vowels="αειο",
    ),
}

GIVEN_NAMES = {
    name: style
    for lexicon in LEXICONS.values()
    for style in (FEMALE, MALE)
    for name in lexicon.names[style].split()
}
# Honorifics mapped to the gender they imply, if any.
TITLES = (
    dict.fromkeys(
        "mrs ms miss frau mme mlle madame sra srta señora doña госпожа κυρία".split(),
        FEMALE,
    )
    | dict.fromkeys("mr sir herr herrn monsieur sr señor господин κύριος".split(), MALE)
    | dict.fromkeys("dr prof professor doctor доктор".split())
)
# Phrases that precede a person's name.
INTRODUCTIONS = (
    "my name is",
    "her name is",
    "his name is",
    "their name is",
    "ich heiße",
    "m'appelle",
    "m’appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
    "ονομάζομαι",
)


def get_lexicon(word: str) -> NameLexicon:
    """Return the lexicon for a word's script, falling back to Latin."""
    return LEXICONS.get(unicode_name(word[0], "").partition(" ")[0], LEXICONS["LATIN"])


def infer_surname_style(name: str) -> str:
    """Return `FEMALE_FAMILY` if a lowercase surname has a feminine form, otherwise `FAMILY`."""
    lexicon = get_lexicon(name)
    endings = tuple(lexicon.endings[FEMALE_FAMILY].split())
    return (
        FEMALE_FAMILY
        if name.endswith(endings) or name in lexicon.names[FEMALE_FAMILY].split()
        else FAMILY
    )


pickle_module_by_value(__name__)
