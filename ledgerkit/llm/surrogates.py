"""Personal data in texts replaced by keyed surrogates of the same kind and format.

Found are e-mail addresses, telephone and account numbers, IP addresses,
access tokens, and names of people: a known given name with a surname, and any
name after a title, in a greeting or signature, or before an e-mail address. A surrogate is a keyed permutation of its
original's characters' alphabets: digits stay digits, vowels vowels, capitals
capitals, a valid card number stays valid, and a given name becomes another one of the
same gender and script. The same original has the same surrogate everywhere.
Names are replaced word by word, so a surname has one surrogate, whether it
follows a given name or stands alone in a text that names the person in full.

Before anything is replaced, the surrogates of all distinct surnames and other
originals are checked: one that two originals share, or that is itself personal data found
in the corpus, is drawn again.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.stored import stored
from ledgerkit.operators.joins import join_dimension

#: Given names by script and gender.
GIVEN_NAMES = {
    "latin_female": (
        "Abigail Ada Adriana Agnes Agnieszka Aisha Alejandra Alessandra Alexandra Alice Alicia Alina Alison Amanda "
        "Amber Amelia Amelie Amina Amy Ana Anastasia Andrea Angela Angelika Anita Anja Anna Anne Anne-Marie Annette "
        "Annika Antonia Ashley Astrid Aurélie Ayşe Barbara Beata Beatrice Beatriz Bethany Bianca Birgit Brenda Bridget "
        "Brigitte Brittany Camila Camille Carla Carmen Carol Carolina Caroline Carolyn Catherine Cecilia Céline Chantal "
        "Charlotte Cheryl Chiara Chloe Chloé Christina Christine Cindy Clara Claire Claudia Concepción Cornelia "
        "Cristina Cynthia Daniela Danielle Deborah Debra Denise Diana Diane Dolores Donna Doris Dorothy Edith Eileen "
        "Elaine Eleanor Elena Elisa Elisabeth Elizabeth Ella Ellen Elsa Emily Emma Erica Erika Esther Eva Evelyn Fatima "
        "Fatma Federica Fiona Florence Frances Francesca Franziska Françoise Gabriela Gabriele Gabriella Gisela Giulia "
        "Gloria Greta Guadalupe Hannah Heather Heidi Heike Helen Helena Helga Hélène Ingrid Inés Irene Isabel Isabella "
        "Isabelle Jacqueline Jana Jane Janet Janice Jasmine Jeanne Jennifer Jessica Joan Joana Joanna Johanna Josephine "
        "Joyce Juana Judith Judy Julia Juliana Julie Juliette Karen Karin Katarzyna Kate Katharina Katherine Kathleen "
        "Kathryn Katja Kelly Kerstin Kimberly Kristen Kristina Larissa Laura Lauren Lea Leila Lena Leonie Leticia Linda "
        "Lisa Lorena Louise Lucia Lucía Lucie Lucy Luisa Lydia Magdalena Małgorzata Manuela Margaret Margarita Maria "
        "María Mariana Marie Marina Marion Marlene Marta Martha Martina Mary Mathilde Megan Melanie Melissa Mercedes "
        "Michelle Mónica Monica Monika Monique Nadia Nancy Naomi Natalia Natalie Nathalie Nicole Nina Noemi Nora Olga "
        "Olivia Pamela Patricia Paula Pauline Petra Pilar Priya Rachel Raquel Rebecca Regina Renate Rita Roberta Rocío "
        "Rosa Rosemary Ruth Sabine Sabrina Samantha Sandra Sara Sarah Sharon Shirley Silke Silvia Simone Sofia Sofía "
        "Sonia Sophia Sophie Stefanie Stephanie Susan Susanne Suzanne Sylvia Sylvie Tamara Tanja Tatiana Teresa Theresa "
        "Tiffany Tina Ulrike Ursula Ute Valentina Valeria Valérie Vanessa Vera Verónica Veronica Véronique Vivian Wendy "
        "Ximena Yolanda Yvonne Zoe Zofia"
    ),
    "latin_male": (
        "Aaron Abdul Abdullah Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre "
        "Alfred Alfredo Ali Álvaro Amir Anders André Andreas Andrés Andrew Andrzej Ángel Anthony Antoine Antonio "
        "António Arjun Arthur Arturo Axel Benjamin Bernard Bernd Björn Bradley Brandon Brian Bruce Bruno Bryan Carl "
        "Carlo Carlos Charles Christian Christoph Christophe Christopher Claude Clément Craig César Dale Damien Daniel "
        "Darren David Dennis Derek Didier Diego Dieter Dirk Dmitri Dominik Donald Douglas Dylan Edgar Eduardo Edward "
        "Edwin Emil Emilio Emmanuel Enrique Eric Erich Erik Ernst Ethan Étienne Eugene Evan Fabian Federico Felipe "
        "Felix Ferdinand Fernando Florian Francesco Francis Francisco Franck François Frank Franz Fred Frédéric "
        "Frederick Friedrich Gabriel Gareth Gary Geoffrey Georg George Georges Gerald Gerard Gérard Gerhard Gilbert "
        "Giovanni Giuseppe Gonzalo Gordon Graham Greg Gregory Guido Guillaume Guillermo Gustav Gustavo Günter Günther "
        "Hans Hans-Peter Harald Harold Harry Hassan Hector Héctor Heinrich Heinz Helmut Henri Henrik Henry Herbert "
        "Hermann Horst Howard Hugo Hussein Ian Ibrahim Ignacio Igor Isaac Ivan Jack Jacob Jacques Jaime Jakob Jakub "
        "James Jamie Jan Jason Javier Jean Jean-Pierre Jeffrey Jens Jeremy Jérôme Jerry Jesse Jesús Jim Joachim Joaquín "
        "Joe Joel Johan Johann Johannes John Johnny Jonas Jonathan Jorge José Jose Josef Joseph Joshua João Juan Julian "
        "Julien Jürgen Justin Jörg Kai Karl Karl-Heinz Keith Kenneth Kevin Klaus Krzysztof Kurt Kyle Lars Larry Laurent "
        "Lawrence Leonard Leonardo Liam Lorenzo Louis Luca Lucas Luis Lukas Luke Maciej Malcolm Manfred Manuel Marc "
        "Marcel Marcin Marco Marcos Marcus Mario Markus Martin Mateo Mathieu Matteo Matthew Matthias Maurice Max "
        "Maximilian Mehmet Michael Michał Michel Miguel Mikael Mohamed Mohammad Mohammed Muhammad Mustafa Nathan Neil "
        "Nicholas Nicolas Nicolás Niels Nigel Nikolai Noah Norbert Norman Olaf Oliver Olivier Omar Oscar Óscar Oskar "
        "Otto Pablo Paolo Pascal Patrick Paul Paulo Pedro Peter Philip Philipp Philippe Phillip Pierre Piotr Rafael "
        "Rahul Rainer Raj Ralf Ralph Ramón Raúl Raymond René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf "
        "Ronald Ruben Rubén Rudolf Russell Ryan Salvador Samuel Scott Sean Sebastian Sebastián Sergio Simon Stanley "
        "Stefan Stéphane Stephen Steve Steven Stuart Sven Terry Theodore Thierry Thomas Thorsten Tim Timothy Tobias "
        "Todd Tomás Tomasz Tony Torsten Travis Trevor Ulrich Uwe Vicente Victor Víctor Vincent Vincenzo Vladimir Walter "
        "Wayne Werner Wilhelm William Wolfgang Xavier Yusuf Yves Zachary"
    ),
    "cyrillic_female": (
        "Александра Алина Алла Анастасия Анна Валентина Валерия Вера Вероника Виктория Галина Дарья Евгения Екатерина "
        "Елена Елизавета Ирина Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталия "
        "Наталья Нина Оксана Ольга Полина Раиса Светлана София Тамара Татьяна Юлия Яна"
    ),
    "cyrillic_male": (
        "Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валерий Василий Виктор Виталий Владимир "
        "Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид "
        "Максим Михаил Никита Николай Олег Павел Пётр Роман Семён Сергей Станислав Степан Фёдор Юрий Яков"
    ),
}
#: Characters that may stand for each other.
ALPHABETS = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчш", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШ",
)
HEX_ALPHABETS = ("0123456789", "abcdef", "ABCDEF")

_START, _END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
IP = rf"(?<![\p{{L}}\p{{N}}.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
_HEX = r"[0-9A-Fa-f]{1,4}"
#: Addresses that others can reach start with a group of four digits.
IP6 = rf"{_START}[0-9A-Fa-f]{{4}}:(?:(?:{_HEX}:){{6}}{_HEX}|(?:{_HEX}:){{0,5}}:(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![\p{{L}}\p{{N}}:])"
#: National numbers start with 0 and have 9 to 12 digits; dates with a year look similar.
NATIONAL = (
    rf"{_START}(?!\d\d[./-]\d\d[./-]\d{{4}})(?=\d(?:[ ./-]?\d){{8,11}}{_END})"
    rf"(?:0[1-9]\d{{8,9}}|0\d{{1,4}}(?:[ ./-]\d{{2,8}}){{1,4}}){_END}"
)
PHONE = rf"(?<![\p{{L}}\p{{N}}])(?:\+\d{{1,3}}[ .-]?(?:\(?\d{{2,4}}\)?[ .-]?){{2,4}}\d{{2,4}}|\(?\d{{3}}\)?[ .-]\d{{3}}[ .-]\d{{4}}){_END}"
ACCOUNT = rf"{_START}(?:\d{{3}}-\d\d-\d{{4}}|[A-Z]{{2}}\d\d(?: ?[A-Z\d]{{4}}){{3,7}}|\d(?:[ -]?\d){{12,18}}){_END}"
TOKEN = rf"{_START}(?:[0-9a-f]{{32,}}|[0-9A-F]{{32,}}|(?=[A-Za-z]*\d)(?=\d*[A-Za-z])[A-Za-z\d]{{24,}}){_END}"


def _any_of(words: list[str]) -> str:
    """A pattern for any of ``words``, the longest first, that reads common beginnings once."""
    by_letter: dict[str, list[str]] = {}
    for word in words:
        by_letter.setdefault(word[:1], []).append(word[1:])
    optional = by_letter.pop("", None) is not None
    branches = [re.escape(letter) + _any_of(rest) for letter, rest in sorted(by_letter.items())]
    return f"(?:{'|'.join(branches)}){'?' if optional else ''}" if branches else ""


_GIVEN = _any_of(sorted({n for names in GIVEN_NAMES.values() for n in names.split()}))
_WORD = r"\p{Lu}(?:['’]\p{Lu})?[\p{Ll}\p{M}]+(?:\p{Lu}[\p{Ll}\p{M}]+)?"
_PARTICLE = "(?:de|da|do|dos|del|della|di|du|la|van|von|der|den|zu|ten|ter|bin|al)"
_SURNAME = rf"(?:{_PARTICLE} ){{0,3}}{_WORD}(?:-{_WORD})?{_END}"
_TITLE = (
    r"(?:(?:Dr|Prof|Mr|Mrs|Ms|Mme|Mlle|Sr|Sra|M)\. |(?:Dr|Prof|Professor|Doctor|Mr|Mrs|Ms|Miss|Mister|Herrn?|Frau|Monsieur|Madame|Mme|Mlle"
    r"|Señora?|Signora?|Господин|Госпожа) ){1,3}"
)
_GREETING = (
    r"(?:Dear|Hi|Hello|Hey|Hallo|Lieber?|Sehr geehrter?|Guten Tag|Cher|Chère|Bonjour|Hola|Estimad[oa]|Querid[oa]|Caro|Cara|Gentile"
    r"|Уважаем(?:ый|ая)|Дорог(?:ой|ая)|Здравствуйте,) "
)
_CLOSING = (
    r"(?:(?:(?:Best|Kind|Kindest|Warm|Warmest|With best|With kind) (?:regards|wishes)|Best|Regards|Yours (?:sincerely|faithfully|truly)"
    r"|Sincerely(?: yours)?|Cheers|Thanks|Thank you|Mit freundlichen Grüßen|(?:Viele|Liebe|Beste) Grüße|(?:Bien c|C)ordialement|Saludos"
    r"|Atentamente|Un saludo|С уважением)(?:[,.!]\s{1,4}|\s{0,2}\n\s{0,2}))"
)
#: Capitalised words that follow a title or greeting, or stand before an address, without being a name.
_NO_NAME = (
    r"(?!(?:A|An|The|This|That|These|Those|I|He|She|It|We|You|They|My|Your|His|Her|Our|Their|In|On|At|To|For|From|Of|By|With|And|Or|But|If|So|As"
    r"|No|Not|When|While|After|Before|There|Then|Please|Contact|Write|Email|Mail|Cc|Reply|Send|Author|Sirs?|Madam|All|Everyone|Everybody|Team"
    r"|Customers?|Friends?|Colleagues?|Editor|Reader|Readers|Members?|World|President|Speaker|Chairman|Minister|Der|Die|Das|Ein|Eine|Und|Ich|Sie"
    r"|Er|Es|Wir|Damen|Herren|Le|La|Les|Un|Une|Il|Elle|El|Los|Las|Una|Господа|Коллеги|Друзья)(?![\p{L}\p{N}]))"
)
_PERSON = rf"{_NO_NAME}(?:(?:{_WORD}|\p{{Lu}}\.) ){{0,2}}{_SURNAME}"
#: What stands before a name and stays.
BEFORE_NAME = rf"(?:{_GREETING}|{_CLOSING})?(?:{_TITLE})?"
NAME = rf"{_START}(?=\p{{Lu}})(?:" + "|".join((
    rf"{_GIVEN} (?:(?:\p{{Lu}}\.|{_GIVEN}) )?{_SURNAME}",
    rf"{_TITLE}{_NO_NAME}(?:(?:\p{{Lu}}\.|{_GIVEN}) ){{0,2}}{_SURNAME}",
    rf"{_GREETING}{_PERSON}(?=[ \t]*+(?:[,!:\r\n]|\z))",
    rf"{_CLOSING}{_PERSON}(?=[ \t]*+(?:[,.<(\[\r\n]|\z))",
    rf"{_NO_NAME}{_WORD} (?:\p{{Lu}}\. )?{_SURNAME}(?=,? ?[<(\[]?(?:mailto:)?[\p{{L}}\p{{N}}._%+-]++@)",
)) + ")"
#: All but names have a digit or an @ in their first word; looking for it first spares most words the rest.
PERSONAL = rf"{_START}(?=[^\s\d@]*+[\d@])(?:{'|'.join((EMAIL, IP, IP6, PHONE, ACCOUNT, NATIONAL, TOKEN))})|{NAME}"
#: Draws after which a surrogate that still collides is kept and reported as an error.
MAX_DRAWS = 20


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _turned(char: Column, by: Column, alphabets: tuple[str, ...]) -> Column:
    """``char`` moved ``by`` places in its alphabet; other characters stay."""
    moves = []
    for letters in alphabets:
        place = F.position(char, F.lit(letters))
        moves.append(F.when(place > 0, F.substring(F.lit(letters), F.pmod(place - 1 + by, F.lit(len(letters))) + 1, F.lit(1))))
    return F.coalesce(*moves, char)


def _permuted(text: Column, key: Column, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """A keyed one-to-one change of ``text`` within its characters' alphabets.

    Four Feistel rounds: each half in turn is moved by a digest of the other.
    """

    def moved(half: Column, other: Column, turn: Column) -> Column:
        def with_digest(digest: Column) -> Column:
            chars = F.filter(F.split(half, ""), lambda c: c != "")

            def turned(char: Column, i: Column) -> Column:
                by = F.conv(F.substring(digest, F.pmod(i * 3, F.lit(60)) + 1, F.lit(4)), 16, 10).cast("int")
                return _turned(char, by, alphabets)

            return F.array_join(F.transform(chars, turned), "")

        return _let(F.sha2(F.concat_ws("|", key, turn, other), 256), with_digest)

    middle = F.floor(F.length(text) / 2).cast("int")
    halves = F.struct(F.substring(text, F.lit(1), middle).alias("a"), F.substring(text, middle + 1, F.length(text)).alias("b"))

    def turn(state: Column, number: Column) -> Column:
        first = F.struct(moved(state["a"], state["b"], number).alias("a"), state["b"].alias("b"))
        second = F.struct(state["a"].alias("a"), moved(state["b"], state["a"], number).alias("b"))
        return F.when(number % 2 == 0, first).otherwise(second)

    return F.aggregate(F.array(*map(F.lit, range(4))), halves, turn, lambda s: F.concat(s["a"], s["b"]))


def _check_sum(number: Column) -> Column:
    """Luhn sum of the digits that stand before a check digit."""
    digits = F.filter(F.split(F.reverse(F.regexp_replace(number, r"\D", "")), ""), lambda c: c != "")

    def weighed(char: Column, i: Column) -> Column:
        double = char.cast("int") * 2
        return F.when(i % 2 == 0, F.when(double > 9, double - 9).otherwise(double)).otherwise(char.cast("int"))

    return F.aggregate(F.transform(digits, weighed), F.lit(0), lambda a, b: a + b)


def _new_number(number: Column, key: Column) -> Column:
    """Another number whose check digit is as right or wrong as before."""
    before = F.substring(number, F.lit(1), F.length(number) - 1)
    last = F.right(number, F.lit(1)).cast("int")

    def closed(changed: Column) -> Column:
        return F.concat(changed, F.pmod(last + _check_sum(before) - _check_sum(changed), F.lit(10)).cast("string"))

    return _let(_permuted(before, key), closed)


def _new_address(ip: Column, key: Column) -> Column:
    """Another IP address; each half of it is moved by a digest of the other."""
    octets = F.transform(F.split(ip, r"\."), lambda o: o.cast("int"))

    def turn(state: Column, number: Column) -> Column:
        other = F.when(number % 2 == 0, F.slice(state, 3, 2)).otherwise(F.slice(state, 1, 2))
        digest = F.sha2(F.concat_ws("|", key, number, F.array_join(other.cast("array<string>"), ".")), 256)

        def moved(octet: Column, i: Column) -> Column:
            by = F.conv(F.substring(digest, i * 2 + 1, F.lit(2)), 16, 10).cast("int")
            return F.when(F.floor(i / 2) == number % 2, (octet + by) % 256).otherwise(octet)

        return F.transform(state, moved)

    return F.aggregate(F.array(*map(F.lit, range(4))), octets, turn, lambda s: F.array_join(s.cast("array<string>"), "."))


def _other_given_name(name: Column, secret: str) -> Column:
    """Another given name of the same gender and script; null for an unknown one."""
    others = []
    for kind, names in GIVEN_NAMES.items():
        known = F.split(F.lit(names), " ")
        n = len(names.split())
        by = 1 + int(hashlib.sha256(f"{secret}|{kind}".encode()).hexdigest(), 16) % (n - 1)
        place = F.array_position(known, name).cast("int")
        others.append(F.when(place > 0, F.element_at(known, (place - 1 + by) % n + 1)))
    return F.coalesce(*others)


def _name_words(original: Column) -> Column:
    """The words of a found name, each with the ``role`` that says how it is replaced.

    A given name becomes another one, an initial another letter, and particles
    stay. The rest are surnames and unknown names. A known given name counts as
    a surname where it is last, but for greetings and signatures without another word.
    """
    before = F.regexp_extract(original, f"^{BEFORE_NAME}", 0)
    words = F.split(F.substring(original, F.length(before) + 1, F.length(original)), " ")
    informal = (before != "") & ~before.rlike(f"{_TITLE}$") & (F.size(words) == 1)
    known = F.split(F.lit(" ".join(GIVEN_NAMES.values())), " ")

    def with_role(word: Column, i: Column) -> Column:
        role = (
            F.when(word.rlike(rf"^{_PARTICLE}$"), "particle").when(word.rlike(r"^\p{Lu}\.$"), "initial")
            .when(((i < F.size(words) - 1) | informal) & F.array_contains(known, word), "given").otherwise("surname")
        )
        return F.struct(word.alias("word"), role.alias("role"))

    return F.concat(F.array(F.struct(before.alias("word"), F.lit("particle").alias("role"))), F.transform(words, with_role))


def _new_name(name: Column, key: Column, secret: str, longer: Column, special: Column | None) -> Column:
    """``name`` with each word replaced by its role; ``special`` has surrogates of surnames that were drawn again."""

    def new(part: Column) -> Column:
        drawn = _permuted(F.concat(part["word"], longer), key)
        if special is not None:
            drawn = F.coalesce(F.element_at(special, part["word"]), drawn)
        return (
            F.when(part["role"] == "particle", part["word"]).when(part["role"] == "given", _other_given_name(part["word"], secret))
            .when(part["role"] == "initial", _permuted(part["word"], key)).otherwise(drawn)
        )

    def joined(parts: Column) -> Column:
        words = F.transform(parts, new)
        return F.concat(F.element_at(words, 1), F.array_join(F.slice(words, 2, F.size(words)), " "))

    return _let(_name_words(name), joined)


def _is_name(original: Column) -> Column:
    return ~original.rlike(r"[\d@]")


def drawn_parts(original: Column) -> Column:
    """What surrogates are drawn for: the surnames in a name, and anything else as a whole."""
    surnames = F.transform(F.filter(_name_words(original), lambda w: w["role"] == "surname"), lambda w: w["word"])
    return F.when(_is_name(original), surnames).otherwise(F.array(original))


def surrogate(original: Column, secret: str, draw: Column | int = 0, special: Column | None = None) -> Column:
    """The surrogate of one found original, by ``secret``; another one for each ``draw``.

    ``special`` maps parts that were drawn again to their surrogates.
    """
    draw = F.lit(draw) if isinstance(draw, int) else draw
    key = F.concat(F.lit(f"{secret}|"), draw.cast("string"))
    # There are few short surnames, so later draws are longer.
    longer = F.substring(F.lit("anelirosa"), F.lit(1), F.floor(draw / 3).cast("int"))

    def whole(pattern: str) -> Column:
        return original.rlike(f"^(?:{pattern})$")

    at = F.position(F.lit("@"), original)
    domain = F.substring(original, at + 1, F.length(original))
    ending = F.substring_index(domain, ".", -1)
    site = F.substring(domain, F.lit(1), F.length(domain) - F.length(ending))
    country = F.regexp_extract(original, r"^(?:\+\d{1,3}(?=\D)|0)", 0)
    new = (
        F.when(_is_name(original), _new_name(original, key, secret, longer, special))
        .when(at > 0, F.concat(_permuted(F.substring(original, F.lit(1), at - 1), key), F.lit("@"), _permuted(site, key), ending))
        .when(whole(IP), _new_address(original, key))
        .when(whole(r"\d(?:[ -]?\d){12,18}"), _new_number(original, key))
        .when(whole(f"[0-9a-f]{{32,}}|[0-9A-F]{{32,}}|{IP6}"), _permuted(original, key, HEX_ALPHABETS))
        .otherwise(F.concat(country, _permuted(F.substring(original, F.length(country) + 1, F.length(original)), key)))
    )
    return new if special is None else F.when(_is_name(original), new).otherwise(F.coalesce(F.element_at(special, original), new))


def _pattern(text: Column) -> Column:
    """What to look for in ``text``: personal data, and surnames of the people that it names in full; null if it can't hold any."""
    names = F.regexp_extract_all(text, F.lit(NAME), F.lit(0))
    surnames = F.array_distinct(F.flatten(F.transform(names, drawn_parts)))
    alone = F.concat(F.lit(f"{PERSONAL}|{_START}(?:"), F.array_join(surnames, "|"), F.lit(f"){_END}"))
    # One pass over the characters settles most texts.
    possible = text.rlike(r"\A[^\d@]*+[\d@]") | text.rlike(NAME)
    return F.when(possible, F.when(F.size(surnames) > 0, alone).otherwise(F.lit(PERSONAL)))


def _redrawn(originals: DataFrame, secret: str) -> DataFrame:
    """``original, surrogate`` of those whose first surrogate is taken, after drawing again until none is."""
    drawn = stored(originals.select("original", F.lit(0).alias("draw"), surrogate(F.col("original"), secret).alias("surrogate")), "surrogates")
    for _ in range(MAX_DRAWS):
        taken = drawn.groupBy("surrogate").agg(F.min("original").alias("first"), F.count("*").alias("n")).where("n > 1")
        shared = drawn.join(taken, "surrogate").where("original != first").select("original")
        real = drawn.join(originals.select(F.col("original").alias("surrogate")), "surrogate", "left_semi").select("original")
        again = stored(shared.union(real).distinct().withColumn("taken", F.lit(True)), "taken-surrogates")
        if again.isEmpty():
            return drawn.where("draw > 0").select("original", "surrogate")
        draw = F.col("draw") + F.coalesce(F.col("taken"), F.lit(False)).cast("int")
        new = F.when(F.col("taken"), surrogate(F.col("original"), secret, F.col("draw") + 1)).otherwise(F.col("surrogate"))
        drawn = stored(drawn.join(again, "original", "left").select("original", draw.alias("draw"), new.alias("surrogate")), "surrogates")
    raise ValueError(f"surrogates still collide after {MAX_DRAWS} draws")


def replace_personal_data(docs: DataFrame, secret: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by surrogates.

    ``secret`` keys the surrogates; whoever lacks it can't undo them. All rows
    and columns are kept, and texts without personal data stay as they are,
    null and empty ones included. With ``count_col``, a column of that name
    tells how many passages were replaced.
    """
    text = F.col(text_col)
    found = docs.where(text.isNotNull()).select(text.alias("text")).select("text", _pattern(F.col("text")).alias("pattern"))
    found = found.select(
        F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"),
        F.array_distinct(F.flatten(F.transform(F.regexp_extract_all("text", F.col("pattern"), F.lit(0)), drawn_parts))).alias("originals"),
    )
    mentions = stored(found.where("size(originals) > 0").select("a", "b", F.explode("originals").alias("original")), "mentions")
    redrawn = _redrawn(mentions.select("original").distinct(), secret)
    # Texts with a redrawn surrogate are known by two hashes; they carry these surrogates along.
    special = stored(
        mentions.join(redrawn, "original").groupBy("a", "b")
        .agg(F.map_from_entries(F.collect_set(F.struct("original", "surrogate"))).alias("special")),
        "special-surrogates",
    )
    rows = docs.select(F.struct("*").alias("row"), text.alias("text")).select(
        "*", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"), _pattern(F.col("text")).alias("pattern")
    )
    parts = join_dimension(rows, special, ["a", "b"], "left").select(
        "row", "text", "special", F.split("text", F.col("pattern"), -1).alias("between"),
        F.regexp_extract_all("text", F.col("pattern"), F.lit(0)).alias("originals"),
    )
    new = F.transform("originals", lambda o: surrogate(o, secret, special=F.col("special")))
    joined = F.array_join(F.zip_with("between", new, lambda t, s: F.concat(t, F.coalesce(s, F.lit("")))), "")
    replaced = F.coalesce(joined, "text")
    columns = [replaced.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != count_col]
    if count_col:
        columns.append(F.when(F.col("originals").isNull(), 0).otherwise(F.size("originals")).alias(count_col))
    return parts.select(*columns)
