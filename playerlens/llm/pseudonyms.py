"""Keyed pseudonyms that keep the format of numbers, dates and addresses in texts.

A found value is validated, split into digits, letters or calendar days, and permuted by a
Feistel network over exactly the values its format allows. The permutation depends on the
key and the kind of value only, so equal values stay linked across documents, different
values never merge, and whoever holds the key can turn pseudonyms back.

Numbers often stand side by side, so the pattern of one value may run into the next. Cards in
their usual groups are therefore looked for at every group of digits and kept only if their
check digit is right; phone numbers and dates come next, and cards in other groups last.

| Value | Valid if | Stays the same |
| --- | --- | --- |
| payment card | 13 to 19 digits with a right check digit | length, grouping, a right check digit |
| phone number | ten digits in groups of 3, 3 and 4 | country code, punctuation |
| other phone number | has a country code, or French, German or Spanish groups | country code, punctuation, zeros that begin a group |
| social security number | digits in groups of 3, 2 and 4 | punctuation, zeros that begin a group |
| bank account (IBAN) | length of its country, right check digits | country, grouping, right check digits |
| IPv4 address | four numbers up to 255 | four numbers up to 255 |
| date | exists in the calendar | notation, and the 400-year cycle it lies in |
| e-mail address | has a local part and a domain | domain, and the kind of every character |
| access token | 20 or more letters and digits, both present | kind of every character |
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.llm.let import let

ROUNDS = 8

# A match starts where a name starts or the last match ended, so long runs of letters are read once.
EMAIL = r"(?:\G|(?<![\p{L}0-9._%+-]))[\p{L}0-9._%+-]*[\p{L}0-9]@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
TOKEN = r"(?<![\p{L}0-9_])(?=[A-Za-z_]*[0-9])(?=[0-9_]*[A-Za-z])[A-Za-z0-9_]{20,}(?![\p{L}0-9_])"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9/-]|\.[0-9])"
PHONE = r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"

# Where the groups of a number end because the next number begins.
NEXT = (r"(?! (?:\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])|0[1-9][0-9]{1,4}[ /-][0-9]|0[1-9](?:[ .-][0-9]{2}){4}))")
COUNTRY_CODE = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
GROUPED = "|".join((
    r"\+3[34][ .-]?(?:\(0\)[ .-]?)?[0-9](?:[ .-]?[0-9]){8}(?![0-9])",                      # +34 612 345 678
    COUNTRY_CODE + rf"(?:{NEXT}[ ./()-]{{0,2}}[0-9]){{6,12}}(?![0-9])",                     # +49 30 1234567
    r"(?<![0-9])0[1-9](?:[ .-][0-9]{2}){4}(?![0-9])",                                       # 06 12 34 56 78
    r"(?<![0-9])\(?0[1-9][0-9]{1,4}\)?[ /-]{1,3}[0-9]{5,9}(?:-[0-9]{1,4})?(?![0-9])",       # 030 1234567
    rf"(?<![0-9])\(?0[1-9][0-9]{{1,4}}\)?[ /-]{{1,3}}[0-9]{{2,4}}(?:{NEXT}[ -][0-9]{{2,4}}){{1,3}}(?![0-9])",
    r"(?<![0-9])[6-9][0-9]{2}[ -](?:[0-9]{3}[ -][0-9]{3}|[0-9]{2}[ -][0-9]{2}[ -][0-9]{2})(?![0-9])",   # 612 345 678
    r"(?<![0-9])[6-9][0-9] [0-9]{3} [0-9]{2} [0-9]{2}(?![0-9])",                            # 91 234 56 78
    r"(?<![0-9])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])"))                                # 123-45-6789
WORDS = "|".join((EMAIL, TOKEN))
NUMBERS = "|".join((ADDRESS, DATE, PHONE, GROUPED, CARD))

IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN = r"(?<![\p{L}0-9])(?:" + "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()) + r")(?![\p{L}0-9])"

# Cards as they are printed, found from every group of digits on; the shorter ones go first.
PRINTED = tuple(rf"(?<![0-9])(?=({groups})(?![0-9]))" for groups in (
    r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}", r"[0-9]{4}(?:[ -][0-9]{4}){3}[ -][0-9]{1,3}"))

# A Gregorian cycle of 400 years has 189 * 773 days.
CYCLE_START, CYCLE_DAYS, CYCLE_PART = "1700-01-01", 146097, 773


def permute(cells: Column, key: Column, kind: str, back: bool = False) -> Column:
    """Permute an array of structs (value, size), each value from 0 to below its size.

    Each round shifts one half of the values by amounts drawn from a keyed digest of the
    other half. `back` runs the rounds in reverse.
    """
    def shifted(side: Column, other: Column, turn: Column) -> Column:
        told = F.array_join(F.transform(other, lambda cell: cell["value"].cast("string")), ",")
        draw = lambda i: F.conv(F.substring(F.sha2(F.concat_ws(
            "|", key, F.lit(kind), turn, i, told), 256), 1, 12), 16, 10).cast("bigint")
        return F.transform(side, lambda cell, i: F.struct(
            F.pmod(cell["value"] + F.lit(-1 if back else 1) * F.pmod(draw(i), cell["size"]), cell["size"]).alias("value"),
            cell["size"].alias("size")))

    def turned(halves: Column, turn: Column) -> Column:
        return F.when(turn % 2 == 0, F.struct(
            shifted(halves["left"], halves["right"], turn).alias("left"), halves["right"].alias("right"))).otherwise(
            F.struct(halves["left"].alias("left"), shifted(halves["right"], halves["left"], turn).alias("right")))

    middle = F.floor(F.size(cells) / 2).cast("int")
    start = F.struct(F.slice(cells, F.lit(1), middle).alias("left"),
                     F.slice(cells, middle + 1, F.size(cells) - middle).alias("right"))
    turns = F.array(*(F.lit(turn) for turn in (reversed(range(ROUNDS)) if back else range(ROUNDS))))
    return F.aggregate(turns, start, turned, lambda halves: F.concat(halves["left"], halves["right"]))


def _cell(value: Column, size: Column | int) -> Column:
    return F.struct(value.cast("bigint").alias("value"), F.lit(size).cast("bigint").alias("size"))


def _by_character(text: Column, first: Callable[[Column, Column], Column], size: Callable[[Column, Column], Column],
                  key: Column, kind: str, back: bool) -> Column:
    """Permute the characters of `text` within ranges: `first` and `size` of each one's range."""
    def written(chars: Column) -> Column:
        cells = F.transform(chars, lambda c, i: _cell(F.ascii(c) - first(c, i), size(c, i)))
        return let(permute(cells, key, kind, back), lambda moved: F.array_join(F.transform(
            chars, lambda c, i: F.when(size(c, i) == 1, c).otherwise(
                F.char(F.get(moved, i)["value"] + first(c, i)))), ""))
    return let(F.split(text, ""), written)


def _letters_and_digits(text: Column, key: Column, kind: str, back: bool) -> Column:
    """Digits stay digits and letters stay letters of their case; in hexadecimal text, up to f."""
    letters = F.when(text.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), 6).otherwise(26)
    first = lambda c, i: (F.when(c.rlike("[0-9]"), 48).when(c.rlike("[a-z]"), 97)
                          .when(c.rlike("[A-Z]"), 65).otherwise(F.ascii(c)))
    size = lambda c, i: F.when(c.rlike("[0-9]"), 10).when(c.rlike("[A-Za-z]"), letters).otherwise(1)
    return _by_character(text, first, size, key, kind, back)


def _luhn_sum(digits: Column) -> Column:
    """Sum of a digit string by the card check rule, the last digit counted once."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), c.cast("int"))))
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)


def _card(value: Column, key: Column, back: bool) -> Column:
    """All digits but the last are permuted; the last one becomes the right check digit."""
    digit = lambda c, i: F.when(c.rlike("[0-9]"), 10).otherwise(1)
    start = lambda c, i: F.when(c.rlike("[0-9]"), 48).otherwise(F.ascii(c))
    body = _by_character(F.substring(value, F.lit(1), F.length(value) - 1), start, digit, key, "card", back)
    return let(body, lambda b: F.concat(b, F.pmod(
        -_luhn_sum(F.concat(F.regexp_replace(b, "[^0-9]", ""), F.lit("0"))), F.lit(10)).cast("string")))


def _phone(value: Column, key: Column, back: bool) -> Column:
    """The ten last digits are permuted; area and exchange start with 2 to 9 if they did before."""
    national = F.regexp_extract(value, r"(\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4})$", 1)
    order = lambda i: F.length(F.regexp_replace(F.substring(national, F.lit(1), i + 1), "[^0-9]", ""))
    leading = lambda i: order(i).isin(1, 4)
    first = lambda c, i: F.when(~c.rlike("[0-9]"), F.ascii(c)).when(leading(i) & (c >= "2"), 50).otherwise(48)
    size = lambda c, i: (F.when(~c.rlike("[0-9]"), 1).when(leading(i) & (c >= "2"), 8).when(leading(i), 2).otherwise(10))
    return F.concat(F.substring(value, F.lit(1), F.length(value) - F.length(national)),
                    _by_character(national, first, size, key, "phone", back))


def _grouped(value: Column, key: Column, back: bool) -> Column:
    """Digits are permuted after the country code, so that each group still begins as its pattern asks."""
    national = F.regexp_replace(value, f"^{COUNTRY_CODE}", "")
    before = lambda i, k: F.when(i >= k, F.substring(national, i - k + 1, F.lit(1))).otherwise("")
    begins = lambda i: ~before(i, 1).rlike("[0-9]")
    second = lambda i: (before(i, 1) == "0") & ~before(i, 2).rlike("[0-9]")
    first = lambda c, i: (F.when(~c.rlike("[0-9]") | ((begins(i) | second(i)) & (c == "0")), F.ascii(c))
                          .when(begins(i), F.when(c < "6", 49).otherwise(54)).when(second(i), 49).otherwise(48))
    size = lambda c, i: (F.when(~c.rlike("[0-9]") | ((begins(i) | second(i)) & (c == "0")), 1)
                         .when(begins(i), F.when(c < "6", 5).otherwise(4)).when(second(i), 9).otherwise(10))
    return F.concat(F.substring(value, F.lit(1), F.length(value) - F.length(national)),
                    _by_character(national, first, size, key, "grouped", back))


def _account_rest(value: Column) -> Column:
    """An IBAN, its first four characters moved to the end and letters read as 10 to 35, modulo 97."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(
        c.rlike("[0-9]"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))


def _is_account(value: Column) -> Column:
    return value.rlike(f"^{IBAN}$") & F.substring(value, 3, 2).between("02", "98") & (_account_rest(value) == 1)


def _account(value: Column, key: Column, back: bool) -> Column:
    """Letters and digits after the check digits are permuted, and the check digits made right."""
    first = lambda c, i: F.when(c.rlike("[0-9]"), 48).when(c.rlike("[A-Z]"), 65).otherwise(F.ascii(c))
    size = lambda c, i: F.when(c.rlike("[0-9]"), 10).when(c.rlike("[A-Z]"), 26).otherwise(1)
    country = F.substring(value, 1, 2)
    return let(_by_character(F.substring(value, F.lit(5), F.length(value)), first, size, key, "account", back),
               lambda rest: F.concat(country, F.lpad((98 - _account_rest(F.concat(country, F.lit("00"), rest))).cast(
                   "string"), 2, "0"), rest))


def _address(value: Column, key: Column, back: bool) -> Column:
    cells = F.transform(F.split(value, r"\."), lambda part: _cell(part, 256))
    return F.array_join(F.transform(permute(cells, key, "address", back), lambda cell: cell["value"].cast("string")), ".")


def _date(value: Column, key: Column, back: bool) -> Column:
    """Calendar days move within their 400-year cycle. Slashes are read month first, else day first."""
    def moved(day: Column, notation: str) -> Column:
        number = F.datediff(day, F.lit(CYCLE_START).cast("date"))
        place = F.pmod(number, F.lit(CYCLE_DAYS))
        cells = F.array(_cell(F.floor(place / CYCLE_PART), CYCLE_DAYS // CYCLE_PART), _cell(place % CYCLE_PART, CYCLE_PART))
        return let(permute(cells, key, "date", back), lambda cell: F.date_format(F.date_add(
            F.lit(CYCLE_START).cast("date"), (number - place + F.get(cell, F.lit(0))["value"] * CYCLE_PART
                                              + F.get(cell, F.lit(1))["value"]).cast("int")), notation))
    read = lambda pattern: F.try_to_timestamp(value, F.lit(pattern)).cast("date")
    return (F.when(value.contains("-"), moved(read("yyyy-MM-dd"), "yyyy-MM-dd"))
            .when(value.contains("."), moved(read("dd.MM.yyyy"), "dd.MM.yyyy"))
            .when(read("MM/dd/yyyy").isNotNull(), moved(read("MM/dd/yyyy"), "MM/dd/yyyy"))
            .otherwise(moved(read("dd/MM/yyyy"), "dd/MM/yyyy")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _word(value: Column, key: Column, back: bool) -> Column:
    """The pseudonym of an e-mail address, access token or bank account without spaces."""
    local = F.substring_index(value, "@", 1)
    return F.when(value.contains("@"), F.concat(
        _letters_and_digits(local, key, "email", back), F.substring(value, F.length(local) + 1, F.length(value)))
    ).when(_is_account(value), _account(value, key, back)).otherwise(_letters_and_digits(value, key, "token", back))


def _number(value: Column, key: Column, back: bool) -> Column:
    """The pseudonym of a found number, or null if it is not valid."""
    full = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(full(ADDRESS), F.when(F.forall(F.split(value, r"\."), lambda part: part.cast("int") < 256),
                                         _address(value, key, back)))
            .when(full(DATE), _date(value, key, back))
            .when(full(PHONE), _phone(value, key, back))
            .when(full(GROUPED), _grouped(value, key, back))
            .when(_luhn_sum(_digits(value)) % 10 == 0, _card(value, key, back)))


def _accounts_and_cards(text: Column) -> Column:
    """Pattern of the valid IBANs and cards that `text` holds in their usual groups; matches nothing if there are none."""
    found = F.concat(*(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) for pattern in PRINTED))
    accounts = F.filter(F.regexp_extract_all(text, F.lit(IBAN), F.lit(0)), _is_account)
    cards = F.filter(found, lambda value: _luhn_sum(_digits(value)) % 10 == 0)
    return let(F.concat(accounts, cards), lambda valid: F.when(
        F.size(valid) == 0, "(?!)").otherwise(F.concat(
            F.lit("(?<![0-9])(?:"), F.array_join(F.array_distinct(valid), "|"), F.lit(")(?![0-9])"))))


def _replaced(text: Column, pattern: Column, change: Callable[[Column], Column],
              rest: Callable[[Column], Column] | None = None) -> Column:
    """Struct (text, n): `text` with `change` applied to all matches and `rest` to what lies between them.

    A match that `change` has no value for stays. `rest` returns such a struct too.
    """
    def changed(value: Column) -> Column:
        return let(F.coalesce(change(value), value), lambda new: F.struct(
            new.alias("text"), (new != value).cast("bigint").alias("n")))

    def joined(parts: Column) -> Column:
        return F.struct(
            F.array_join(F.transform(parts["between"], lambda part, i: F.concat(
                part["text"], F.coalesce(F.get(parts["found"], i)["text"], F.lit("")))), "").alias("text"),
            F.aggregate(F.concat(parts["between"], parts["found"]), F.lit(0).cast("bigint"),
                        lambda total, part: total + part["n"]).alias("n"))

    same = lambda part: F.struct(part.alias("text"), F.lit(0).cast("bigint").alias("n"))
    return let(F.struct(F.transform(F.split(text, pattern, -1), rest or same).alias("between"),
                        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), changed).alias("found")), joined)


def pseudonymise(text: Column, key: Column | str, back: bool = False) -> Column:
    """Struct (text, n_values): the text with every valid value replaced, and how many there were.

    Null stays null with no values; an empty text stays empty. `back` restores the originals.
    """
    key = F.lit(key)
    numbers = lambda part: _replaced(part, F.lit(NUMBERS), lambda value: _number(value, key, back))
    checked = lambda value: F.when(value.rlike("^[A-Z]"), _account(value, key, back)).otherwise(_card(value, key, back))
    cards = lambda part: let(_accounts_and_cards(part), lambda pattern: _replaced(part, pattern, checked, numbers))
    done = _replaced(text, F.lit(WORDS), lambda value: _word(value, key, back), cards)
    unchanged = F.struct(text.alias("text"), F.lit(0).cast("bigint").alias("n_values"))
    return F.when(text.rlike("[0-9@]"), let(done, lambda new: F.struct(
        new["text"].alias("text"), new["n"].alias("n_values")))).otherwise(unchanged)


def pseudonymise_documents(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """`docs` with pseudonyms in `column` and the number of replaced values in n_values.

    Every row is treated alone: nulls, empty texts and repeated rows stay as they are, and all
    other columns are kept. A column named n_values is replaced. Plans, and so `explain()` and
    event logs, do not show the key.
    """
    hidden = docs.sparkSession.createDataFrame([(key,)], "key string").scalar()
    keyed = docs.select(F.struct("*").alias("row"), hidden.alias("key"))
    row, done = F.col("row"), F.col("done")
    return keyed.select("row", pseudonymise(row.getField(column), F.col("key")).alias("done")).select(
        *((done["text"] if name == column else row.getField(name)).alias(name) for name in docs.columns if name != "n_values"),
        done["n_values"].alias("n_values"))
