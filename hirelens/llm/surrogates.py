"""Personal data in texts replaced by surrogates of the same kind and format.

Found are e-mail addresses, phone numbers with a country code, of North America or with a leading
zero, card and bank account numbers (IBAN), US social security numbers, IPv4 and IPv6 addresses,
secrets of 32 or more letters and digits, access keys with a known beginning, and names after a title, these also where the same text repeats them without one. A keyed hash makes the surrogate, so an entity has the same one
wherever it occurs, and nobody without the key can link the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.batches import stored

#: Titles that precede a name, by the gender they tell.
TITLES = {
    "male": ["Mr", "Mister", "Sir", "Herr", "Herrn", "Monsieur", "M", "Señor", "Sr", "Signor", "Senhor", "Господин", "Κύριος"],
    "female": [
        "Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Sra", "Señorita", "Srta", "Signora",
        "Senhora", "Госпожа", "Κυρία",
    ],
    "either": ["Dr", "Dra", "Prof", "Professor"],
}
#: Common given names, by gender. A name that begins with one needs no title. Names that are
#: also places or ordinary words aren't among them.
GIVEN_NAMES = {
    "male": (
        "Adam Albert Alexander Alexandre Andreas Andrew Antonio Benjamin Bernhard Carlos Charles Christian Christopher Daniel David"
        " Edward Eric Felipe Fernando Francisco François Friedrich Gabriel George Gustav Hans Harold Heinrich Henry Hugo Jacques"
        " Jakob James Javier Jean Johann John Jonathan Jorge José Joseph Juan Jürgen Karl Klaus Kevin Laurent Louis Lukas Manuel"
        " Martin Matthew Matthias Michael Michel Miguel Nicolas Oliver Patrick Paul Pedro Peter Philip Philippe Pierre Rafael Richard"
        " Robert Stefan Stephen Steven Thomas Timothy Tobias Walter Werner William Wolfgang"
    ).split(),
    "female": (
        "Alice Amanda Andrea Angela Anna Anne Barbara Brigitte Camille Carmen Caroline Catherine Christine Claudia Deborah Elena"
        " Elizabeth Emily Emma Ewa Françoise Gabriele Hannah Helen Ingrid Isabel Isabelle Jane Jennifer Jessica Johanna Julia Julie"
        " Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Martina Mary Michelle Monika Nancy Nathalie Nicole"
        " Pamela Patricia Petra Pilar Rachel Rebecca Sabine Sandra Sarah Sofia Sophie Stefanie Susan Susanne Sylvie Teresa Ursula"
    ).split(),
}
#: Names that are ordinary words too. Alone and without a title, they are taken for the word.
ORDINARY = (
    "april august june may monday friday sunday summer winter spring christmas"
    " black white brown green gray grey blue rose gold silver schwarz weiß weiss braun grün blanc noir rouge blanco negro rojo"
    " long short young old small little strong sharp sweet rich wise good best love joy hope grace faith will mark bill frank"
    " groß gross klein kurz lang jung neu alt grand petit leblanc bueno bravo"
    " baker bishop butcher carpenter carter cook farmer fisher gardener hunter judge king knight mason miller page pope porter"
    " potter priest prince shepherd singer taylor turner weaver"
    " bauer fischer jäger kaiser koch könig müller richter schneider wagner weber boulanger fournier marchand roi rey"
    " banks bell berg bush church cross day field fields ford forest fox glass hall hill home house lake lane moon north park"
    " pool power price read reed stone street sun wall west wolf wood woods stein wald fontaine fuentes iglesias torres"
).split()
#: Syllables of invented names, one for each hexadecimal digit.
SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "ha", "ke", "li", "mo", "na", "pe", "ri", "so", "ta", "ve", "wi", "zo"],
    "cyrillic": ["ба", "ве", "ги", "до", "жа", "зе", "ки", "ло", "ма", "не", "пи", "ро", "са", "те", "фи", "хо"],
    "greek": ["βα", "γε", "δι", "ζο", "θα", "κε", "λι", "μο", "να", "πε", "ρι", "σο", "τα", "φε", "χι", "ψο"],
    "han": list("王李张刘陈杨赵黄周吴徐孙马朱胡林"),
    "hangul": list("김이박최정강조윤장임한오서신권황"),
    "arabic": ["با", "تي", "جو", "حا", "دي", "رو", "زا", "سي", "شو", "صا", "في", "قو", "كا", "لي", "مو", "نا"],
}
#: How invented given names end, where the script's languages tell a gender by it.
ENDINGS = {
    "latin": ("n", "na"), "cyrillic": ("н", "на"), "greek": ("νος", "να"), "han": ("", ""), "hangul": ("", ""), "arabic": ("د", "ة")
}

#: What phone numbers keep: country codes of one, two or three digits, or a leading zero and the next digit.
COUNTRY_CODE = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|0\d)"
#: Beginnings of access keys, which tell whose they are.
KEY_START = r"(?:gh[oprsu]_|github_pat_|glpat-|xox[abeprs]-|sk-|[prs]k_(?:live|test)_|AIza|eyJ)"

#: Words that begin sentences and so aren't names, even after an initial.
_NO_NAMES = (
    "The|This|That|These|Those|There|Then|He|She|It|I|We|You|They|And|But|Or|So|In|On|At|If|When|Who|What|Why|How|Where|For|From|With|"
    "After|Before|As|His|Her|Our|My|Your|Their|Der|Die|Das|Er|Sie|Es|Ich|Wir|Und|Aber|Im|Am|Dann|Mit|Nach|Il|Elle|Ils|Elles|Le|La|Les|"
    "Et|Mais|Un|Une|Él|Ella|El|Los|Las|Y|Pero|Он|Она|Они|Это|Мы|Вы|Но|Как"
)
_INITIALS = r"(?:\p{Lu}\.-?)+"
_PARTICLE = r"(?:v[ao]n(?: de[rnm]?)?|de(?: l[ao]s?)?|del|della|di|da|dos|du|te[rn]|bin|ben|ibn|al)"
#: A capitalised word with its hyphens and apostrophes, but without a genitive's ending.
_WORD = (
    rf"(?!(?:{_NO_NAMES})(?!\p{{L}}))(?:d['’]|[ae]l-)?\p{{Lu}}[\p{{L}}\p{{M}}]*+"
    r"(?:['’-](?![sS](?!\p{L}))[\p{L}\p{M}]++)*"
)
#: A word in a script without capitals.
_UNCASED = r"[\p{Lo}\p{M}]{1,12}+"
_NAME_PART = rf"(?:{_PARTICLE} )?(?:{_INITIALS}(?= (?:{_PARTICLE} )?\p{{Lu}})|{_WORD}|{_UNCASED})"
# "M" is a title only with its full stop, and "Sr" isn't one after a name.
_TITLE = "(?:" + "|".join(
    {"M": r"M(?=\.)", "Sr": r"(?<!\p{Lu}\p{L}{1,20} )Sr"}.get(title, title) for titles in TITLES.values() for title in titles
) + ")"
#: A title and the whole name after it, in two groups.
TITLED = rf"(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})({_TITLE})\.?\s(?:(?:Dr|Prof)\.? )*({_NAME_PART}(?: {_NAME_PART}){{0,5}})"
# Java wants no counted groups when it looks back.
_AFTER_TITLE = (
    r"(?=[\p{Lu}\p{Lo}])(?<=(?:" + "|".join(title for titles in TITLES.values() for title in titles) + r")\.?\s"
    + r"(?:(?:Dr|Prof)\.? )?" * 2 + r"(?:\p{Lu}\.[ -]?)?" * 3 + f"(?:{_PARTICLE} )?)"
)
_GIVEN = "(?:" + "|".join(name for names in GIVEN_NAMES.values() for name in names) + ")"
#: A common given name with at most another one, and a surname.
FULL_NAME = (
    rf"(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}}){_GIVEN}(?:[ -]{_GIVEN})?(?: {_INITIALS})? (?:{_PARTICLE} )?(?!{_TITLE}\.?\s){_WORD}"
)
#: Entities other than names, found in one pass. All begin where no letter or digit is before them.
ENTITY = r"(?<![\p{L}\p{N}])(?:" + "|".join(
    [
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
        r"(?=[A-Za-z]*+[0-9])[0-9A-Za-z]{32,}+(?![\p{L}\p{N}])",
        r"A[KS]IA[0-9A-Z]{16}(?![\p{L}\p{N}])",
        KEY_START + r"(?=[A-Za-z_.-]*+[0-9])[0-9A-Za-z_.-]{15,}[0-9A-Za-z_]",
        r"(?=[0-9a-z+/]*+[A-Z])(?=[0-9A-Z+/]*+[a-z])(?=[A-Za-z+/]*+[0-9])[0-9A-Za-z+/]{40}(?![\p{L}\p{N}+/=])",
        r"[A-Z]{2}\d{2}(?:[0-9A-Z]{11,27}"
        r"| [0-9A-Z]{4}(?: (?=[A-Z]*+\d)[0-9A-Z]{4}){2,6}(?: (?=[A-Z]*+\d)[0-9A-Z]{1,3})?)(?![\p{L}\p{N}])",
        r"(?=[A-Fa-f:]*+[0-9])(?=[0-9A-Fa-f]{1,4}:)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
        r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6}|(?:[0-9A-Fa-f]{1,4}:){1,7}:)(?![\p{L}\p{N}:])",
        r"(?=[0-9+(])(?:"
        r"\d{1,3}+(?:\.\d{1,3}+){3}(?!\.?\d)"
        r"|\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\p{L}\p{N}])"
        r"|3[47]\d{2}([ -]?)\d{6}\2\d{5}(?![\p{L}\p{N}])|3[0689]\d{2}([ -]?)\d{6}\3\d{4}(?![\p{L}\p{N}])"
        r"|(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\p{L}\p{N}])"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
        r"|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
        # Neither dates nor book numbers.
        r"|(?<![./-])(?!\d\d([./-])\d\d\4(?:19|20)\d\d(?!\d))(?=(?:[ ()./-]{0,2}\d){9,14}(?!\d))"
        r"\(?0\d{1,4}\)?(?:[ ./-]\d{2,8}){1,4}(?!\d)"
        r"|(?<!ISBN[: ]{1,2})0[1-9]\d{8,9}(?![\p{L}\p{N}]))",
    ]
) + ")"


def _known_names(text: Column) -> Column:
    """``word, kind, identity`` of all words of names that follow a title in ``text``."""
    # Particles and initials aren't among them.
    words = lambda name: F.filter(F.split(name, " "), lambda w: w.rlike(r"\p{Lu}.|^\p{Lo}") & ~w.contains("."))
    titled = F.arrays_zip(*[F.regexp_extract_all(text, F.lit(TITLED), F.lit(i)).alias(n) for i, n in ((1, "title"), (2, "name"))])
    full = F.transform(F.regexp_extract_all(text, F.lit(FULL_NAME), F.lit(0)), lambda n: F.struct(F.lit("").alias("title"), n.alias("name")))

    def known(person: Column) -> Column:
        given = F.split(person["name"], "[ -]")[0]
        female = given.isin(GIVEN_NAMES["female"]) | (~given.isin(GIVEN_NAMES["male"]) & given.endswith("a"))
        told = F.when(person["title"].isin(TITLES["male"]), "male").when(person["title"].isin(TITLES["female"]), "female")
        gender = F.coalesce(told, F.when(female, "female").otherwise("male"))
        return F.transform(
            words(person["name"]),
            lambda w, i: F.struct(
                w.alias("word"),
                F.when(i == F.size(words(person["name"])) - 1, "surname").otherwise(gender).alias("kind"),
                _spoken(w).alias("identity"),
            ),
        )

    likely = text.rlike(rf"(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?:{_TITLE}\.?\s|{_GIVEN}[ -])")
    nothing = F.array().cast("array<struct<word: string, kind: string, identity: string>>")
    return F.when(likely, F.array_distinct(F.flatten(F.transform(F.concat(titled, full), known)))).otherwise(nothing)


def _spoken(word: Column) -> Column:
    """The word of a name in lower case, with one kind of apostrophe."""
    return F.translate(F.lower(word), "’", "'")


def _pattern(names: Column, text: Column) -> Column:
    """``ENTITY``, or also the words of ``names`` where they stand for people.

    Several words in a row and words after a title always do. Alone, a word does unless it is an
    ordinary one: one of ``ORDINARY``, or one that ``text`` also has in lower case.
    """

    def either(words: Column) -> Column:
        # In reverse order, a longer word comes before its beginning.
        spelled = F.reverse(F.array_sort(F.array_distinct(F.concat(words, F.transform(words, F.upper)))))
        return F.concat(F.lit("(?:"), F.regexp_replace(F.array_join(spelled, "|"), "['’]", "['’]"), F.lit(")"))

    def ordinary(word: Column) -> Column:
        small = F.lower(word)
        return small.isin(ORDINARY) | ((small != word) & F.regexp_like(text, F.concat(F.lit(r"(?<=\s)"), small, F.lit(r"(?=[\s,;:!?])"))))

    words = F.array_distinct(F.transform(names, lambda n: n["word"]))
    alone = F.filter(words, lambda w: ~ordinary(w))
    more = F.concat(F.lit(f"(?: (?:{_INITIALS} |{_PARTICLE} )*"), either(words), F.lit(")"))
    people = F.concat(
        F.lit("(?:"), either(words), more, F.lit("+|" + _AFTER_TITLE), either(words),
        F.when(F.size(alone) > 0, F.concat(F.lit("|"), either(alone))).otherwise(""), F.lit(r")(?![\p{L}\p{N}])"),
    )
    return F.when(F.size(names) > 0, F.concat(F.lit(ENTITY[:-1] + "|"), people, F.lit(")"))).otherwise(F.lit(ENTITY))


def _searched(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_names``, the ``_pattern`` of their entities, and all entities in ``_found``."""
    named = docs.withColumn("_names", _known_names(F.col("text"))).withColumn("_pattern", _pattern(F.col("_names"), F.col("text")))
    # Only texts with a digit, an @ or a name are searched.
    likely = F.col("text").rlike("[0-9@]") | (F.size("_names") > 0)
    found = F.regexp_extract_all("text", F.col("_pattern"), F.lit(0))
    return named.withColumn("_found", F.when(likely, found).otherwise(F.array().cast("array<string>")))


def _kind(entity: Column) -> Column:
    return (
        F.when(entity.contains("@"), "email")
        .when(entity.contains(":"), "address6")
        .when(entity.rlike(r"^[0-9A-Fa-f]{32,}$"), "secret")
        .when(entity.rlike(r"^[A-Z]{2}\d{2}(?:[0-9A-Z]{11,27}| [0-9A-Z ]+)$"), "account")
        .when(entity.rlike(r"^A[KS]IA[0-9A-Z]{16}$|[0-9].*[A-Za-z]|[A-Za-z].*[0-9]"), "key")
        .when(~entity.rlike("[0-9]"), "name")
        .when(entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "address")
        .when(entity.rlike(r"^\d{3}-\d{2}-\d{4}$"), "social")
        .when(entity.rlike(r"^(\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}|3\d{3}[ -]?\d{6}[ -]?\d{4,5})$"), "card")
        .otherwise("phone")
    )


def _groups(address: Column) -> Column:
    """The 32 hexadecimal digits of an IPv6 address."""
    halves = F.split(F.lower(address), "::")
    head, tail = [F.filter(F.split(F.coalesce(F.get(halves, F.lit(i)), F.lit("")), ":"), lambda g: g != "") for i in (0, 1)]
    groups = F.concat(head, F.array_repeat(F.lit("0"), 8 - F.size(head) - F.size(tail)), tail)
    return F.array_join(F.transform(groups, lambda g: F.lpad(g, 4, "0")), "")


def _parts(entity: Column, names: Column) -> Column:
    """``kind, identity`` of what gets a surrogate of its own: each word of a name, or the whole entity.

    An identity stays the same however the entity is written. A phone number with a country code
    keeps its plus. Initials and particles of names have no kind.
    """
    kind, words = _kind(entity), F.split(entity, " ")
    digits = F.regexp_replace(entity, r"(?!^\+)\D", "")
    part = lambda k, i: F.struct(k.alias("kind"), i.alias("identity"))

    def named(word: Column, i: Column) -> Column:
        kinds = F.transform(F.filter(names, lambda n: n["identity"] == _spoken(word)), lambda n: n["kind"])
        # A word known as both is a surname at the end and a given name before it.
        return part(F.when(i == F.size(words) - 1, F.array_max(kinds)).otherwise(F.array_min(kinds)), _spoken(word))

    identity = (
        F.when(kind.isin("card", "phone", "social"), digits)
        .when(kind == "address6", _groups(entity))
        .when(kind == "account", F.replace(entity, F.lit(" "), F.lit("")))
        .when(kind == "key", entity)
        .otherwise(F.lower(entity))
    )
    whole = part(kind, identity)
    return F.when(kind == "name", F.transform(words, named)).otherwise(F.array(whole))


def _luhn(digits: Column) -> Column:
    """The check digit that makes ``digits`` and it a valid card number."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise(d.cast("int") * 2 % 10 + F.floor(d.cast("int") / 5).cast("int")),
    )
    return F.pmod(-F.aggregate(doubled, F.lit(0), lambda a, d: a + d), F.lit(10)).cast("string")


def _account(country: Column, rest: Column) -> Column:
    """A bank account number with valid check digits."""
    add = lambda a, c: F.when(c.rlike(r"\d"), a * 10 + F.ascii(c) - 48).otherwise(a * 100 + F.ascii(c) - 55) % 97
    remainder = F.aggregate(F.split(F.concat(rest, country, F.lit("00")), ""), F.lit(0), add)
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), rest)


def _value(kind: Column, identity: Column, tries: Column, key: str) -> Column:
    """The surrogate's identity: the n-th one that the key gives for this identity."""
    code = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, identity, tries.cast("string")), 256)
    digits, n = F.translate(code, "abcdef", "012345"), F.length(identity)
    letters = F.translate(code, "0123456789abcdef", "bcdfghjklmnpqrst")
    byte = lambda i: F.conv(F.substring(code, 2 * i + 1, 2), 16, 10).cast("int")
    # Cards of fewer than 16 digits are told by their first two.
    brand = F.when(n < 16, F.substring(identity, 1, 2)).otherwise("")
    body = F.concat(brand, F.substr(digits, F.lit(1), n - 1 - F.length(brand)))
    valid = F.substr(identity, n, F.lit(1)) == _luhn(F.substr(identity, F.lit(1), n - 1))
    script = F.coalesce(*[F.when(identity.rlike(rf"\p{{Is{s.capitalize()}}}"), s) for s in SYLLABLES if s != "latin"], F.lit("latin"))
    syllables = F.create_map(*[F.lit(x) for s, all_ in SYLLABLES.items() for i, y in enumerate(all_) for x in (f"{s}{i:x}", y)])
    spoken = lambda start, n: F.array_join(
        F.transform(F.split(F.substr(code, F.lit(start), n), ""), lambda c: F.element_at(syllables, F.concat(script, c))), ""
    )
    endings = F.create_map(*[F.lit(x) for s, pair in ENDINGS.items() for g, y in zip(("male", "female"), pair) for x in (f"{s} {g}", y)])
    # Names get longer with each try, so that there are enough of them.
    surname = spoken(1, tries + F.when(script.isin("han", "hangul"), 2).otherwise(5))
    given = F.concat(spoken(31, tries + F.when(script.isin("han", "hangul"), 2).otherwise(3)), F.element_at(endings, F.concat_ws(" ", script, kind)))
    kept = F.when(kind == "account", 4).otherwise(F.length(F.regexp_extract(identity, f"^(?:{KEY_START}|A[KS]IA)", 0)))

    def alike(c: Column, i: Column) -> Column:
        """A digit for a digit, and a letter of the same case for a letter."""
        at = i % 64 + 1
        letter = F.substr(letters, at, F.lit(1))
        return (
            F.when(i < kept, c).when(c.rlike("[0-9]"), F.substr(digits, at, F.lit(1)))
            .when(c.rlike("[a-z]"), letter).when(c.rlike("[A-Z]"), F.upper(letter)).otherwise(c)
        )

    same_form = F.array_join(F.transform(F.split(identity, ""), alike), "")
    number = lambda start, least, most: (F.conv(F.substring(code, start, 8), 16, 10).cast("long") % (most - least + 1) + least).cast("string")
    social = F.concat(number(1, 100, 665), F.lpad(number(9, 1, 99), 2, "0"), F.lpad(number(17, 1, 9999), 4, "0"))
    country = F.regexp_extract(identity, COUNTRY_CODE, 0)
    return (
        F.when(kind == "email", F.concat(F.substring(letters, 1, 10), F.lit("@"), F.substring(letters, 11, 8), F.lit(".example.com")))
        .when(kind == "surname", surname)
        .when(kind.isin("male", "female"), given)
        .when(kind == "secret", F.substr(F.repeat(code, F.ceil(n / 64).cast("int")), F.lit(1), n))
        .when(kind == "key", same_form)
        .when(kind == "account", _account(F.substring(identity, 1, 2), F.substr(same_form, F.lit(5), n)))
        .when(kind == "social", social)
        .when(kind == "address6", F.concat(F.lit("20010db8"), F.substring(code, 1, 24)))
        .when(kind == "address", F.concat_ws(".", *[(byte(i) % 223 + 1 if not i else byte(i)).cast("string") for i in range(4)]))
        .when(kind == "card", F.concat(body, F.when(valid, _luhn(body)).otherwise(F.substr(digits, n, F.lit(1)))))
        .otherwise(F.concat(country, F.substr(digits, F.lit(1), n - F.length(country))))
    )


def _written(entity: Column, values: Column) -> Column:
    """``values``, one for each part of ``entity``, in its format."""
    kind, value = _kind(entity), values[0]
    # Digits, and an account's letters, go to the places of such.
    start, number = F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), F.regexp_replace(value, r"\+", "")

    def place(done: Column, c: Column) -> Column:
        digit = c.rlike("[0-9A-Z]")
        return F.struct(
            F.concat(done["text"], F.when(digit, F.substr(number, done["next"], F.lit(1))).otherwise(c)).alias("text"),
            (done["next"] + digit.cast("int")).alias("next"),
        )

    digits = F.aggregate(F.split(entity, ""), start, place)["text"]
    cased = lambda w, v: F.when(v.isNull(), w).when(w == F.upper(w), F.upper(v)).otherwise(F.initcap(v))
    name = F.array_join(F.zip_with(F.split(entity, " "), values, cased), " ")
    upper = entity == F.upper(entity)
    value = F.when(kind == "address6", F.regexp_replace(value, "(.{4})(?=.)", "$1:")).otherwise(value)
    placed = kind.isin("card", "phone", "social", "account")
    return F.when(kind == "name", name).when(placed, digits).when(upper, F.upper(value)).otherwise(value)


def _retried(identities: DataFrame, key: str) -> DataFrame:
    """``kind, identity, tries`` of those whose first surrogate is another entity or another's surrogate."""
    current = stored(identities.withColumn("tries", F.lit(0)))
    while True:
        valued = current.withColumn("value", _value(F.col("kind"), F.col("identity"), F.col("tries"), key))
        owners = valued.groupBy("kind", "value").agg(F.min("identity").alias("owner"))
        real = identities.select(F.col("kind"), F.col("identity").alias("value"), F.lit(True).alias("real"))
        judged = stored(
            valued.join(owners, ["kind", "value"]).join(real, ["kind", "value"], "left").select(
                "kind", "identity", "tries", (F.col("real").isNotNull() | (F.col("owner") != F.col("identity"))).alias("again")
            )
        )
        if judged.where("again").isEmpty():
            return current.where("tries > 0")
        current = judged.select("kind", "identity", (F.col("tries") + F.col("again").cast("int")).alias("tries"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (``doc_id, text``) with surrogates in ``text``, and their number in ``n_replaced``.

    Texts without personal data stay as they are, null ones stay null. Two entities of one kind
    never get the same surrogate, and none gets one that occurs in ``docs`` itself: surrogates
    of all distinct entities are compared as they are written, and clashing ones are made anew.
    Phone and card numbers count as the same in any format. Each word of a name has a surrogate
    of its own, so two people of one surname still share it, and differ by their given names. Names are known
    by a title, and then replaced in the whole text; initials and particles stay. Card numbers keep a valid check digit, account numbers
    their country and get valid check digits, access keys keep their beginning, phone numbers their
    country code, names their gender and script. A column ``n_replaced`` is replaced.
    """
    found = _searched(docs.drop("n_replaced"))
    entities = _searched(docs.select("doc_id", "text")).select("doc_id", "_names", F.explode("_found").alias("entity"))
    parts = entities.select("doc_id", F.inline(_parts(F.col("entity"), F.col("_names"))))
    named = stored(parts.where("kind is not null"))
    retried = stored(_retried(named.select("kind", "identity").distinct(), key))
    if retried.isEmpty():
        found = found.withColumn("_tries", F.expr("cast(map() as map<string, int>)"))
    else:
        label = F.concat_ws(" ", "kind", "identity")
        tries = named.join(retried, ["kind", "identity"]).groupBy(F.col("doc_id").alias("_doc")).agg(
            F.map_from_entries(F.collect_set(F.struct(label, "tries"))).alias("_tries")
        )
        found = found.join(tries, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")

    def value(part: Column) -> Column:
        tries = F.coalesce(F.element_at("_tries", F.concat_ws(" ", part["kind"], part["identity"])), F.lit(0))
        return F.when(part["kind"].isNotNull(), _value(part["kind"], part["identity"], tries, key))

    def surrogate(entity: Column) -> Column:
        return _written(entity, F.transform(_parts(entity, F.col("_names")), value))

    between = F.split("text", F.col("_pattern"), -1)
    replaced = F.array_join(
        F.zip_with(between, F.transform("_found", surrogate), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""
    )
    text = F.when(F.size("_found") > 0, replaced).otherwise(F.col("text"))
    columns = [text.alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "n_replaced"]
    return found.select(*columns, F.greatest(F.size("_found"), F.lit(0)).alias("n_replaced"))
