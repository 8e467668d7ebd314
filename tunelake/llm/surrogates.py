"""Replacing personal data and credentials by surrogates of the same kind and format.

Every detected entity gets a replacement that depends only on a secret key and
on the entity itself, so all mentions in all documents stay linked. Characters
are exchanged for others of their class (digit, letter, vowel, case, script),
card numbers keep a valid check digit, and given names become other given names
of the same gender and script. Each exchange is a keyed permutation without
fixed points: distinct entities get distinct surrogates and none keeps its own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from ipaddress import AddressValueError, IPv6Address
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.columns import in_steps, map_text, texts
from tunelake.llm.given_names import ALSO_WORDS, GIVEN_NAMES

#: Each given name's list, and its place there.
_GIVEN = {name: (kind, names, i) for kind, names in ((kind, names.split()) for kind, names in GIVEN_NAMES.items())
          for i, name in enumerate(names)}
#: Words before a name; they stay.
TITLES = set("""
    Mr Mrs Ms Miss Mx Dr Prof Professor Doctor Herr Herrn Frau Mme Mlle Madame Monsieur Señor Señora Señorita Sr Sra Srta Don Doña
    Господин Госпожа Κύριος Κυρία Κύριε""".split())
#: Words of address before a name; they stay.
GREETINGS = set("""
    Dear Hi Hello Hey Liebe Lieber Hallo Cher Chère Bonjour Salut Hola Estimado Estimada Querido Querida
    Уважаемый Уважаемая Дорогой Дорогая Здравствуйте Привет Αγαπητέ Αγαπητή""".split())
#: Capitalised words that are no part of a name, even next to one.
NO_NAMES = set("""
    A All An And Any Are As At Be But By Can Did Do Does For From Had Has Have He Her His How I If In Into Is It Its My No Not Now Of On Or Our Out She
    So That The Their Then There These They This Those To Today Up Was We Were What When Where Which Who Why With You Your
    Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March July September October November December
    Aber Als Am An Auch Auf Aus Bei Da Das Dem Den Der Des Die Ein Eine Er Es Für Hat Ich Ihr Im In Ist Mit Nach Nicht Noch Oder Sie Sind Und Von War Was Wenn Wer Wie Wir Zu
    Au Aux Avec Ce Ces Cette Dans De Des Du Elle Elles En Est Et Il Ils Je La Le Les Leur Mais Nous On Ou Par Pas Pour Que Qui Sa Se Ses Son Sur Un Une Vous
    Al Con Cuando Del El Ella Ellos Era Es Esta Este La Las Lo Los Más No Nos Para Pero Por Porque Que Se Si Su Sus También Un Una Y Yo
    В Во Вы Да Для Его Если За И Из К Как Когда Мы На Не Но Он Она Они От По С Со Так То Ты Что Это Я
    Αν Από Αυτή Αυτό Αυτός Για Δεν Εγώ Η Και Με Να Ο Οι Όταν Σε Στη Στην Στο Τα Την Της Το Τον Του
    Colleague Colleagues Customer Editor Everybody Everyone Friend Friends Guys Madam Sir Sirs Students Team World Damen Herren Kollegen Kunden Welt
    Regards Sincerely Thanks""".split())
#: Character classes; a character is exchanged within its class.
CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
           "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕЁИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
           "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ"]
_CLASS_OF = {c: letters for letters in CLASSES for c in letters}
_HEX = "0123456789abcdef"

_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63})+")
_IP = r"(?P<ip>(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?![\w.]*\d))"
_CARD = r"(?P<card>\d(?:[ -]?\d){12,18}(?!\w))"
_PHONE = (
    r"(?P<phone>(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]?\d{3,4}|\+\d{8,15}"
    # +33 1 23 45 67 89, +33 (0)1 23 45 67 89, +7 (495) 123-45-67
    r"|\+(?=(?:[ ./()-]{0,2}\d){8})\d{1,3}[ .-]?(?:\(0\)[ .-]?)?(?:\(\d{1,5}\)|\d{1,4})(?:[ ./-]\d{2,4}){2,5}"
    # 01 23 45 67 89, unless it stands in a longer row of numbers
    r"|(?<!\d[ .-])0\d(?P<by>[ .-])\d\d(?:(?P=by)\d\d){3}(?![ .-]\d)"
    # 044 123 45 67, 0470 12 34 56, 912 34 56 78, (495) 123-45-67
    r"|(?:\(0\d{1,4}\)|0\d{1,3})[ /-]?\d{3}[ -]\d{2,3}[ -]\d\d|(?<!\d[ .-])(?:0\d|[6-9])\d\d(?:[ -]\d\d){3}(?![ .-]\d)"
    r"|(?:[78][ -]?)?(?:\(\d{3}\)|\d{3})[ -]?\d{3}-\d\d-\d\d)(?!\w))")
#: The end of a number with ten digits of its own, like (314) 555-6532.
_AREA_AND_SEVEN = re.compile(r"(?<!\d)\d{3}\D+\d{3}\D?\d{4}$")
_SSN = r"(?P<ssn>\d{3}-\d{2}-\d{4}(?!\w))"
_NUMBER = re.compile(rf"(?<![\w.])(?=[\d+(])(?:{_IP}|{_SSN}|{_CARD}|{_PHONE})")
_KEYWORDS = ["password", "passwd", "passphrase", "passwort", "pwd", "secret", "token", "apikey", "api_key", "api-key"]
_KEY = re.compile(r"(?<!\w)(?:(?P<prefix>AKIA|AIza|gh[pousr]_|github_pat_|glpat-|npm_|[sr]k_live_|sk-|xox[abeprs]-)[\w-]{16,}|[0-9a-f]{32,}(?!\w))")
_BEARER = re.compile(r"(?<=[Bb]earer )[\w.~+/-]{16,}=*")
_PRIVATE_KEY = re.compile(r"(?<=PRIVATE KEY-----)[A-Za-z0-9+/=\s]{16,}")
#: Two colons with at most four digits between them, as every IPv6 and MAC address has; then all that may be one.
_COLONS = re.compile(r":[0-9A-Fa-f]{0,4}:")
_ADDRESS = re.compile(r"(?<![\w:.])[0-9A-Fa-f:]{6,39}(?![\w:])")
_MAC = re.compile(r"[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}")
_IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
#: A value given to a name with a keyword in it: DB_PASSWORD=..., access_token: ..., "clientSecretKey": "...".
_ASSIGNED = re.compile(
    rf"(?P<name>(?i:{'|'.join(_KEYWORDS)})(?:[_-]\w{{1,40}}|[A-Z0-9]\w{{0,40}})?[\"']?\s*[=:]\s*)"
    r"(?:(?P<quote>[\"'])(?:(?!(?P=quote))[^\n]){6,}|[^\s\"']{6,})")
_CAPITALS = "A-ZÀ-ÖØ-ÞΆ-ΏΑ-ΫЀ-Я" + "".join(c for c in map(chr, range(0x100, 0x250)) if c.isupper())
_PARTICLE = r"(?:(?:van|von|de)(?: (?:de[rnm]?|la|las|los))?|del|della|di|da|dos|du|bin|ibn|ter|ten) "
_NAMES = re.compile(rf"\b[{_CAPITALS}][\w'’-]*(?:\.? (?:{_PARTICLE})?[{_CAPITALS}][\w'’-]*)*")
_WORD = re.compile(rf"(?<![\w'’-])[{_CAPITALS}][\w'’-]*")
_POSSESSIVE = re.compile(r"['’][sS]?$")
#: What stands right before the name of who signs or introduces themselves, in lower case.
CLOSINGS = ["regards", "wishes", "sincerely", "faithfully", "truly", "cheers", "thanks", "thank you", "grüßen", "grüße", "gruß",
            "cordialement", "salutations", "atentamente", "saludos", "с уважением", "με εκτίμηση"]
INTRODUCTIONS = ["my name is", "ich heiße", "mein name ist", "je m'appelle", "me llamo", "mi nombre es", "меня зовут", "με λένε"]
_SIGNS = re.compile(rf"(?i:{'|'.join(CLOSINGS)})[,.!]?[^\S\n]*\n\s*|(?i:{'|'.join(INTRODUCTIONS)}) ")
#: Words before a month or place that is also a given name.
_WHEN_OR_WHERE = re.compile(r"\b(?i:in|since|last|next|this|early|late|until|during|every|im|seit|en|depuis|desde|в) $")
#: Words of a name that follow a title, greeting or given name, at most.
_MORE_NAMES = 3


def keyed_exchange(value: int, size: int, key: bytes) -> int:
    """Where a keyed permutation of ``range(size)`` without fixed points sends ``value``.

    Going back through a permutation, one keyed step ahead, and forth through
    the permutation again moves every number and keeps distinct ones distinct.
    """
    if size < 2:
        return value
    half = (size.bit_length() + 1) // 2
    mask, width = (1 << half) - 1, half // 8 + 1

    def mix(side: int, turn: int) -> int:
        digest = blake2b(side.to_bytes(width, "little") + bytes([turn]), key=key, digest_size=min(64, width)).digest()
        return int.from_bytes(digest, "little") & mask

    def permuted(x: int, turns: list[int]) -> int:
        while True:
            left, right = x >> half, x & mask
            for turn in turns:
                left, right = right, left ^ mix(right, turn)
            x = right << half | left  # swapped, so that the turns in reverse order undo it
            if x < size:
                return x

    step = 1 + int.from_bytes(blake2b(size.to_bytes(size.bit_length() // 8 + 1, "little"), key=key).digest(), "little") % (size - 1)
    return permuted((permuted(value, [3, 2, 1, 0]) + step) % size, [0, 1, 2, 3])


def exchange(text: str, key: bytes, classes: Callable[[int, str], str | None] = lambda _, c: _CLASS_OF.get(c)) -> str:
    """Exchange the characters of ``text`` that have a class, all of them at once."""
    places = [(i, letters) for i, c in enumerate(text) if (letters := classes(i, c)) and c in letters]
    value = 0
    for i, letters in places:
        value = value * len(letters) + letters.index(text[i])
    shape = blake2b("".join(letters[0] for _, letters in places).encode(), key=key, digest_size=32).digest()
    value = keyed_exchange(value, prod(len(letters) for _, letters in places), shape)
    out = list(text)
    for i, letters in reversed(places):
        value, k = divmod(value, len(letters))
        out[i] = letters[k]
    return "".join(out)


def _refill(template: str, characters: str) -> str:
    """The template with its digits replaced one after the other."""
    left = iter(characters)
    return "".join(next(left) if c.isdigit() else c for c in template)


def _check_digit(body: str) -> int:
    doubled = [int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(body))]
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def is_address(text: str) -> bool:
    """Whether hexadecimal groups are an IPv6 or MAC address."""
    if _MAC.fullmatch(text):
        return True
    try:
        return IPv6Address(text).packed[:8] != bytes(8)
    except AddressValueError:
        return False


def iban_rest(text: str) -> int:
    """An account number's remainder, 1 if its check digits are right."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def as_name(word: str) -> str:
    """A word in capitals as names are written otherwise."""
    return word.title() if len(word) > 1 and word.isupper() else word


def own_number(text: str) -> str:
    """The digits of a phone number that all its spellings share: without country code and leading zero."""
    digits = re.sub(r"\D", "", text)
    if text[0] == "+" and digits[0] not in "17" or digits[0] == "0":
        if not _AREA_AND_SEVEN.search(text):
            return digits[1:][-9:]
    return digits[-10:]


@lru_cache(maxsize=1 << 16)
def name_and_role(word: str) -> tuple[int, str, str]:
    """Length without a possessive ending, usual spelling, and what the word tells about names.

    A ``sign`` has a name after it, ``none`` is never part of one, ``given`` is
    a given name, ``word`` one that is also an ordinary word.
    """
    word = _POSSESSIVE.sub("", word)
    name = as_name(word)
    if name in TITLES or name in GREETINGS:
        return len(word), name, "sign"
    if name in NO_NAMES:
        return len(word), name, "none"
    if all(part in _GIVEN for part in name.split("-")):
        return len(word), name, "word" if name in ALSO_WORDS else "given"
    return len(word), name, ""


class Surrogates:
    """The surrogate of every kind of entity under one key."""

    def __init__(self, key: bytes):
        self.keys = {kind: blake2b(kind.encode(), key=key[:64], digest_size=32).digest()
                     for kind in ("email", "domain", "ip", "address", "iban", "card", "phone", "ssn", "secret", "surname", *GIVEN_NAMES)}

    def email(self, text: str) -> str:
        local, _, domain = text.lower().partition("@")
        labels = domain.split(".")
        labels[:-1] = [x if x == "example" else exchange(x, self.keys["domain"]) for x in labels[:-1]]
        new = exchange(local, self.keys["email"]) + "@" + ".".join(labels)
        return "".join(b.upper() if a.isupper() else b for a, b in zip(text, new))

    def ip(self, text: str) -> str:
        value = int.from_bytes(bytes(map(int, text.split("."))), "big")
        return ".".join(map(str, keyed_exchange(value, 1 << 32, self.keys["ip"]).to_bytes(4, "big")))

    def address(self, text: str) -> str:
        new = exchange(text.lower(), self.keys["address"], lambda _, c: _HEX)
        return new.upper() if any(c.isupper() for c in text) else new

    def iban(self, text: str) -> str:
        plain = text.replace(" ", "")
        body = exchange(plain[4:], self.keys["iban"])
        left = iter(f"{plain[:2]}{98 - iban_rest(plain[:2] + '00' + body):02d}{body}")
        return "".join(c if c == " " else next(left) for c in text)

    def token(self, text: str) -> str:
        return exchange(text, self.keys["secret"])

    def private_key(self, text: str) -> str:
        return re.sub(r"\S{1,80}", lambda part: exchange(part[0], self.keys["secret"]), text)

    def card(self, text: str) -> str:
        digits = re.sub(r"\D", "", text)
        body = digits[0] + exchange(digits[1:-1], self.keys["card"])
        last = (_check_digit(body) + int(digits[-1]) - _check_digit(digits[:-1])) % 10
        return _refill(text, body + str(last))

    def phone(self, text: str) -> str:
        digits, own = re.sub(r"\D", "", text), own_number(text)

        def kept_range(i: int, c: str) -> str:
            if len(own) == 10:
                return "23456789" if i in (0, 3) and c in "23456789" else "0123456789"
            return "0123456789" if i else "0" if c == "0" else "123456789"

        return _refill(text, digits[: -len(own)] + exchange(own, self.keys["phone"], kept_range))

    def ssn(self, text: str) -> str:
        return exchange(text, self.keys["ssn"])

    def secret(self, text: str) -> str:
        assigned = _ASSIGNED.match(text)
        start = len(assigned["name"] + (assigned["quote"] or "")) if assigned else len(_KEY.match(text)["prefix"] or "")
        hexadecimal = not text[start:].strip(_HEX)
        return text[:start] + exchange(text[start:], self.keys["secret"], lambda _, c: _HEX if hexadecimal else _CLASS_OF.get(c))

    def given_name(self, text: str) -> str:
        if "-" in text:
            return "-".join(map(self.given_name, text.split("-")))
        kind, names, i = _GIVEN[as_name(text)]
        new = names[keyed_exchange(i, len(names), self.keys[kind])]
        return new.upper() if text.isupper() else new

    def surname(self, text: str) -> str:
        if len(text) > 1 and text.isupper():
            return self.surname(as_name(text)).upper()
        return exchange(text, self.keys["surname"])

    def people(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Given names, names that the words around them tell, and all of these wherever they stand again.

        A title, greeting, closing phrase or given name makes the capitalised
        words after it names, up to the end of the sentence or a word that is
        never one. Given names that are also ordinary words need such a sign or
        a capitalised word after them.
        """
        small = text.lower()
        signed = {m.end() for m in _SIGNS.finditer(text)} if any(sign in small for sign in CLOSINGS + INTRODUCTIONS) else ()
        words, people = [], set()
        for run in _NAMES.finditer(text):
            first, found = run.start(), run[0]
            if " " not in found and first not in signed:
                words.append((first, found))
                name, role = name_and_role(found)[1:]
                if role == "given":
                    people.add(name)
                continue
            own = [(first + w.start(), w[0]) for w in _WORD.finditer(found)]
            words += own
            left = _MORE_NAMES if first in signed else 0
            for k, (start, word) in enumerate(own):
                length, name, role = name_and_role(word)
                stop = text.startswith(".", start + length)
                if role == "sign":
                    left = _MORE_NAMES
                    continue
                if length == 1 and stop:
                    continue  # an initial
                if role == "none":
                    left = 0
                elif role == "given" or role == "word" and (left or not stop and self.names_someone(text, own, k)):
                    people.add(name)
                    left = _MORE_NAMES - 1
                elif left:
                    people.add(name)
                    left -= 1
                if stop:
                    left = 0
        if people:
            for start, word in words:
                length, name, role = name_and_role(word)
                if name in people:
                    yield start, start + length, "given_name" if role in ("given", "word") else "surname"

    @staticmethod
    def names_someone(text: str, run: list[tuple[int, str]], k: int) -> bool:
        """Whether an ordinary word that is also a given name has a surname after it."""
        start = run[k][0]
        return (k + 1 < len(run) and name_and_role(run[k + 1][1])[2] not in ("none", "sign")
                and not _WHEN_OR_WHERE.search(text, max(0, start - 8), start))

    def find(self, text: str) -> list[tuple[int, int, str]]:
        """Start, end and kind of all entities, in order and without overlaps."""
        found = [(m.start(), m.end(), "email") for m in _EMAIL.finditer(text)] if "@" in text else []
        found += [(m.start(), m.end(), "secret") for m in _KEY.finditer(text)]
        small = text.lower()
        if any(word in small for word in _KEYWORDS):
            found += [(m.start(), m.end(), "secret") for m in _ASSIGNED.finditer(text)]
        if "earer " in text:
            found += [(m.start(), m.end(), "token") for m in _BEARER.finditer(text)]
        if "PRIVATE KEY-----" in text:
            found += [(m.start(), m.end(), "private_key") for m in _PRIVATE_KEY.finditer(text)]
        if _COLONS.search(text):
            found += [(m.start(), m.end(), "address") for m in _ADDRESS.finditer(text) if is_address(m[0])]
        found += [(m.start(), m.end(), "iban") for m in _IBAN.finditer(text) if iban_rest(m[0]) == 1]
        found += [(m.start(), m.end(), m.lastgroup) for m in _NUMBER.finditer(text)]
        found += self.people(text)
        order = {"email": 0, "private_key": 1, "token": 1, "secret": 2}
        kept, last = [], 0
        for start, end, kind in sorted(found, key=lambda x: (x[0], order.get(x[2], 3))):
            if start >= last:
                kept.append((start, end, kind))
                last = end
        return kept

    def replace(self, text: str) -> tuple[str, list[tuple[str, str, str]]]:
        """The text with surrogates, and each entity's kind, text and surrogate."""
        parts, entities, last = [], [], 0
        for start, end, kind in self.find(text):
            new = getattr(self, kind)(text[start:end])
            parts += [text[last:start], new]
            entities.append((kind, text[start:end], new))
            last = end
        return "".join([*parts, text[last:]]), entities


@lru_cache(maxsize=4)
def _surrogates(key: bytes) -> Surrogates:
    return Surrogates(key)


def same_entity(kind: str, text: str) -> str:
    """What all spellings of one entity have in common."""
    if kind == "phone":
        return own_number(text)
    if kind == "card":
        return re.sub(r"\D", "", text)
    return text.replace(" ", "") if kind == "iban" else text.lower() if kind in ("email", "address") else text


def clashing_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """Surrogates that more than one entity of a kind would get in these documents: ``kind``, ``surrogate``, ``entities``."""

    def kernel(batches):
        use = _surrogates(key)
        for batch in in_steps(batches, "text"):
            rows = {(kind, same_entity(kind, old), same_entity(kind, new))
                    for text in texts(batch, "text") for kind, old, new in use.replace(text)[1]}
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*rows)],
                                                 names=["kind", "entity", "surrogate"])

    return (map_text(docs.select("text"), kernel, "kind string, entity string, surrogate string").distinct()
            .groupBy("kind", "surrogate").agg(F.count("*").alias("entities")).where("entities > 1"))


def replace_entities(docs: DataFrame, key: bytes, tries: int = 8) -> DataFrame:
    """Replace the personal data in ``text`` by surrogates; all other columns stay.

    Adds ``replaced``, the kinds of the replaced entities in their order (an
    input column of that name is dropped). A null text stays null and has no
    entities. Before anything is replaced, the surrogates of all entities of the
    table are checked; should two entities share one, all are drawn again from
    the next key. ``key`` must stay secret: who has it can link surrogates to
    guessed originals.
    """
    for turn in range(tries):
        drawn = blake2b(turn.to_bytes(4, "little"), key=key[:64], digest_size=32).digest()
        if clashing_surrogates(docs, drawn).isEmpty():
            break
    else:
        raise ValueError("no key gives distinct surrogates")
    keep = [name for name in docs.columns if name != "replaced"]

    def kernel(batches):
        use = _surrogates(drawn)
        for batch in in_steps(batches, "text"):
            done = [(None, []) if text is None else use.replace(text) for text in batch.column("text").to_pylist()]
            columns = [pa.array([text for text, _ in done], pa.string()) if name == "text" else batch.column(name) for name in keep]
            kinds = pa.array([[kind for kind, _, _ in own] for _, own in done], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*columns, kinds], names=[*keep, "replaced"])

    schema = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    return map_text(docs.select(*[F.col(f"`{name}`") for name in keep]), kernel, f"{schema}, replaced array<string>")
