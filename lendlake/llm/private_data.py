"""Format-preserving pseudonyms for personal data, as DataFrame expressions.

Matches are validated first (card and bank account numbers by their check digits,
addresses by their octets, dates by the calendar).  Each valid one is permuted inside its own
format by a keyed Feistel network, so equal values map to equal pseudonyms in
every document while different values never collide.  Everything else in the
text stays byte for byte as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# What may be private data.  Quantifiers are possessive or bounded, so each place of a text is judged in constant time.
EMAIL = r"(?<![\p{L}\p{M}0-9._%+-])[\p{L}\p{M}0-9._%+-]++@[\p{L}\p{M}0-9-]++(?:\.[\p{L}\p{M}0-9-]++){1,9}+"
SECRET = r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,512}+(?![0-9A-Za-z])"
DATE = r"(?:(?<![0-9/-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9/-])|(?<![0-9.])[0-9]{2}\.[0-9]{2}\.[0-9]{4}(?![0-9]|\.[0-9]))"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
LOCAL_PHONE = r"(?:(?<![0-9+])\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)[ .-]?|(?<![0-9.-])[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
FRENCH_PHONE = r"(?<![0-9+])0[1-9](?:[ .-][0-9]{2}){4}(?![0-9])"
SOCIAL_SECURITY = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"

# IPv6 addresses have eight groups, or fewer around one double colon and a digit somewhere.
GROUP = "[0-9A-Fa-f]{1,4}"
ADDRESS_6 = rf"(?<![0-9A-Za-z:.])(?:(?:{GROUP}:){{7}}{GROUP}|(?=[A-Fa-f:]{{0,39}}[0-9])(?:{GROUP}:){{1,6}}:(?:{GROUP}(?::{GROUP}){{0,5}})?)(?![0-9A-Za-z:])"

#: What a number of no fixed length must not run into.
NUMBER = "|".join((DATE, ADDRESS, LOCAL_PHONE, FRENCH_PHONE, SOCIAL_SECURITY, ADDRESS_6))

# Access keys start with a mark of the service that issues them.
KEY_MARK = "(?:AKIA|ASIA|AIza|(?:sk|pk|rk)_(?:live|test)_|sk-|gh[opsur]_|github_pat_|glpat-|xox[abprs]-)"
ACCESS_KEY = rf"(?<![0-9A-Za-z_-]){KEY_MARK}[0-9A-Za-z_-]{{16,512}}+"

# Bank account numbers (IBAN): countries by the number of characters; those of other countries are found where unbroken.
ACCOUNT_LENGTHS = {16: "BE", 18: "DK|FI|NL", 20: "AT|LU", 21: "CH", 22: "DE|GB|IE", 24: "CZ|ES|SE", 25: "PT", 27: "FR|GR|IT", 28: "PL"}
ACCOUNT = "(?<![0-9A-Za-z])(?:%s|[A-Z]{2}[0-9]{2}[0-9A-Z]{11,30})(?![0-9A-Za-z])" % "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items()
)

# Card numbers are unbroken or grouped as on the card.  Groups of four may end in a shorter one, unless that begins another value.
CARD = r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
UNEVEN_CARD = rf"[0-9]{{4}}(?:[ -][0-9]{{4}}){{2,3}}[ -](?!{NUMBER})[0-9]{{1,3}}"
CARD_START, CARD_END = "(?<![0-9A-Za-z])", "(?![0-9A-Za-z])"

# International phone numbers have any grouping and 8 to 15 digits: as many as the country fixes, or all up to the next value.
COUNTRY = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})(?:[ .-]?\(0\))?"
GAP = r"\)?[ ./-]?\(?"
LAST_GAP = rf"\)?[ ./-]?(?!{NUMBER}|{CARD_START}(?:{CARD}){CARD_END})\(?"
FIXED_PHONE = rf"(?<![0-9+])\+(?:(?:1|44(?:[ .-]?\(0\))?)(?:{GAP}[0-9]){{10}}|3[34](?:[ .-]?\(0\))?(?:{GAP}[0-9]){{9}})(?![0-9])"
OTHER_PHONE = rf"(?<![0-9+])\+[0-9](?:{GAP}[0-9]){{7}}(?:{LAST_GAP}[0-9]){{0,7}}(?![0-9])"
CANDIDATE = "|".join((EMAIL, SECRET, ACCESS_KEY, ACCOUNT, ADDRESS_6, DATE, ADDRESS, SOCIAL_SECURITY, FIXED_PHONE, LOCAL_PHONE, FRENCH_PHONE, OTHER_PHONE))
#: Every candidate holds one of these; most texts hold none, and need no closer look.
SIGN = f"[0-9@]|[A-Fa-f]{{32}}|{KEY_MARK}"

# Days from 1900-01-01 up to 2100-01-01: 73,049 = 17 x 4,297, so two uneven halves cover them exactly.
FIRST_DAY, DAY_HALVES = "1900-01-01", (17, 4297)


def _digest(key: str, kind: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), half), 256)


def permute_pair(left: Column, right: Column, sizes: tuple[int, int], key: str, kind: str) -> Column:
    """A keyed permutation of the pairs (left < sizes[0], right < sizes[1]) as struct(left, right)."""

    def step(pair: Column, turn: Column) -> Column:
        def moved(value: Column, other: Column, size: int) -> Column:
            number = F.conv(F.substring(_digest(key, kind, turn, other.cast("string")), 1, 12), 16, 10).cast("bigint")
            return F.pmod(value + number, F.lit(size).cast("bigint"))

        a, b, even = pair["left"], pair["right"], turn % 2 == 0
        return F.struct(
            F.when(even, moved(a, b, sizes[0])).otherwise(a).alias("left"),
            F.when(even, b).otherwise(moved(b, a, sizes[1])).alias("right"),
        )

    start = F.struct(left.cast("bigint").alias("left"), right.cast("bigint").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def permute_text(text: Column, key: str, kind: str, letters: int = 26) -> Column:
    """A keyed permutation of texts of one shape: digits stay digits, letters stay letters of their case.

    Only the first ``letters`` letters of the alphabet are moved; accented Latin letters
    move among themselves if all are.
    """

    ranges = [(48, 10), (65, letters), (97, letters)]
    if letters == 26:
        ranges += [(192, 23), (216, 7), (224, 23), (248, 7)]

    def shifted(half: Column, digest: Column) -> Column:
        def symbol(char: Column, place: Column) -> Column:
            by = F.conv(F.substr(digest, (place % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")
            code, out = F.ascii(char), char
            for first, count in ranges:
                out = F.when(code.between(first, first + count - 1), F.char((code - first + by) % count + first)).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(half, ""), symbol), "")

    def step(pair: Column, turn: Column) -> Column:
        a, b, even = pair["left"], pair["right"], turn % 2 == 0
        return F.struct(
            F.when(even, shifted(a, _digest(key, kind, turn, F.lower(b)))).otherwise(a).alias("left"),
            F.when(even, b).otherwise(shifted(b, _digest(key, kind, turn, F.lower(a)))).alias("right"),
        )

    middle = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), middle).alias("left"), F.substr(text, middle + 1).alias("right"))
    out = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)
    return F.concat(out["left"], out["right"])


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    nth = lambda place: F.length(digits_of(F.substr(shape, F.lit(1), place + 1)))
    fill = lambda char, place: F.when(char.between("0", "9"), F.substr(digits, nth(place), F.lit(1))).otherwise(char)
    return F.array_join(F.transform(F.split(shape, ""), fill), "")


def check_digit(payload: Column) -> Column:
    """The Luhn check digit that completes ``payload``, as text."""

    def weight(char: Column, place: Column) -> Column:
        double = char.cast("int") * 2
        return F.when(place % 2 == 1, char.cast("int")).otherwise(double - F.when(double > 9, 9).otherwise(0))

    total = F.aggregate(F.transform(F.split(F.reverse(payload), ""), weight), F.lit(0), lambda a, b: a + b)
    return ((10 - total % 10) % 10).cast("string")


def is_card(digits: Column) -> Column:
    payload = F.substr(digits, F.lit(1), F.length(digits) - 1)
    return F.concat(payload, check_digit(payload)) == digits


def account_remainder(account: Column) -> Column:
    """The remainder modulo 97 of an IBAN without spaces, its first four characters moved to the end; 1 if it is valid."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step)


def hidden_account(match: Column, key: str) -> Column:
    """The pseudonym of an IBAN: same country and grouping, valid check digits; the match itself if it is not valid."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    country, hidden = F.substr(plain, F.lit(1), F.lit(2)), permute_text(F.substr(plain, F.lit(5)), key, "account")
    check = F.lpad((98 - account_remainder(F.concat(country, F.lit("00"), hidden))).cast("string"), 2, "0")
    new = F.concat(country, check, hidden)
    nth = lambda place: F.length(F.replace(F.substr(match, F.lit(1), place + 1), F.lit(" "), F.lit("")))
    fill = lambda char, place: F.when(char == " ", char).otherwise(F.substr(new, nth(place), F.lit(1)))
    return F.when(account_remainder(plain) == 1, F.array_join(F.transform(F.split(match, ""), fill), "")).otherwise(match)


def candidates(text: Column) -> Column:
    """The pattern of what may be private data in ``text``, with the card numbers it holds spelled out.

    Every place where a card number may start is tried, so that a number before
    or after a card number is not taken for a part of it.
    """
    found = [F.regexp_extract_all(text, F.lit(f"{CARD_START}(?=({shape}){CARD_END})"), F.lit(1)) for shape in (CARD, UNEVEN_CARD)]
    cards = F.array_distinct(F.filter(F.concat(*found), lambda card: is_card(digits_of(card))))
    spelled = F.concat(F.lit(f"{CANDIDATE}|{CARD_START}(?:"), F.array_join(cards, "|"), F.lit(f"){CARD_END}"))
    return F.when(F.size(cards) > 0, spelled).otherwise(CANDIDATE)


def pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of one candidate, or the candidate itself if it is not valid private data."""
    digits = digits_of(match)
    whole = lambda pattern: match.rlike(f"^(?:{pattern})$")

    name, host = F.substring_index(match, "@", 1), F.substring_index(match, "@", -1)
    email = F.concat(permute_text(name, key, "email"), F.lit("@"), host)

    payload = F.substr(digits, F.lit(1), F.length(digits) - 1)
    hidden = permute_text(payload, key, "card")
    card = refill(match, F.concat(hidden, check_digit(hidden)))

    country = F.regexp_extract(match, f"^{COUNTRY}", 0)
    local = F.substr(match, F.length(country) + 1)
    phone = F.concat(country, refill(local, permute_text(digits_of(local), key, "phone")))

    french = F.concat(F.lit("0"), refill(F.substr(match, F.lit(2)), permute_text(F.substr(digits, F.lit(2)), key, "phone")))
    mark = F.regexp_extract(match, f"^{KEY_MARK}", 0)
    access_key = F.concat(mark, permute_text(F.substr(match, F.length(mark) + 1), key, "secret"))

    octets = F.transform(F.split(match, r"\."), lambda part: part.cast("int"))
    joined = permute_pair(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (65536, 65536), key, "address")
    parts = [F.floor(half / 256) if high else half % 256 for half in (joined["left"], joined["right"]) for high in (True, False)]
    address = F.when(F.array_max(octets) <= 255, F.concat_ws(".", *[part.cast("string") for part in parts])).otherwise(match)

    def date(form: str) -> Column:
        day = F.datediff(F.try_to_date(match, form), F.lit(FIRST_DAY).cast("date"))
        a, b = DAY_HALVES
        moved = permute_pair(F.floor(day / b), day % b, DAY_HALVES, key, "date")
        new = F.date_add(F.lit(FIRST_DAY).cast("date"), (moved["left"] * b + moved["right"]).cast("int"))
        return F.when(day.between(0, a * b - 1), F.date_format(new, form)).otherwise(match)

    return (
        F.when(match.contains("@"), email)
        .when(whole(SECRET), permute_text(match, key, "secret", letters=6))
        .when(whole(ACCESS_KEY), access_key)
        .when(whole(ACCOUNT), hidden_account(match, key))
        .when(whole(ADDRESS_6), permute_text(match, key, "address", letters=6))
        .when(whole("[0-9]{4}-[0-9]{2}-[0-9]{2}"), date("yyyy-MM-dd"))
        .when(whole("[0-9]{2}/[0-9]{2}/[0-9]{4}"), date("dd/MM/yyyy"))
        .when(whole(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}"), date("dd.MM.yyyy"))
        .when(whole(ADDRESS), address)
        .when(whole(SOCIAL_SECURITY), refill(match, permute_text(digits, key, "social security")))
        .when(whole(FRENCH_PHONE), french)
        .when(match.startswith("+") | whole(LOCAL_PHONE), phone)
        .otherwise(card)
    )


def pseudonymise(text: Column, key: str) -> Column:
    """``text`` with every valid piece of private data replaced by its pseudonym; null stays null."""

    def replaced(pattern: Column) -> Column:
        hidden = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda match: pseudonym(match, key))
        return F.array_join(F.zip_with(F.split(text, pattern, -1), hidden, lambda part, new: F.concat(part, F.coalesce(new, F.lit("")))), "")

    hidden = F.transform(F.array(candidates(text)), replaced)[0]  # so the pattern is made once a text
    return F.when(text.rlike(SIGN), hidden).otherwise(text)


def pseudonymise_documents(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with the private data in ``column`` replaced; rows, order and other columns stay.

    Covers e-mail names, phone numbers (international ones that start with +, ten
    digits grouped 3-3-4, French ones in pairs), payment card and bank account numbers
    (IBAN), US social security numbers, IPv4 and IPv6 addresses, dates from 1900 to
    2099, long hexadecimal secrets and access keys of well-known services.  Null and empty texts
    are kept; repeated rows get equal results; lengths do not change, but for
    addresses, whose octets may have fewer or more digits.
    """
    return docs.withColumn(column, pseudonymise(F.col(column), key))
