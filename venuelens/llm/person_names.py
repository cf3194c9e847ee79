"""Word lists for detecting and generating person names in Latin, Cyrillic and Greek scripts."""

# Common given names, by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Angela Anna Barbara Camille Carmen Catherine Charlotte
        Claudia Elizabeth Emily Emma Fatima Françoise Hannah Helen Isabel Jane Jennifer Jessica
        Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie Mary María Monika Nancy Nathalie
        Olivia Patricia Priya Rebecca Sabine Sandra Sarah Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Alejandro Andreas Andrew Anthony Antonio Bob Brian Carlos Charles
        Christopher Daniel David Edward François George Hans Jacques James Javier John Joseph José
        Juan Jürgen Kevin Klaus Manuel Matthew Michael Miguel Mohammed Nicolas Paul Peter Pierre
        Richard Robert Stefan Steven Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics. A capitalized word that follows one is treated as a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Consonants and vowels to sample replacement letters from, by script.
LETTERS = {
    "Latin": ("bcdfghjklmnprstvwz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрстф", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αεηιοω"),
}

# Surname suffixes that indicate gender and are therefore preserved during replacement.
GENDERED_ENDINGS = "ов ова ев ева ин ина ский ская ος ου ης".split()
