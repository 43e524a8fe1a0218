"""Pseudonyms for personal data, by a keyed permutation within each value's own format.

Card numbers, telephone numbers, network addresses and dates are found, validated and replaced by
another valid value written the same way.  The replacement is a Feistel permutation, so equal values
stay equal across documents and different ones stay different.  Everything is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = 6
WALK = 64  # moves within which a day meets one on its side of the 12th, all but certainly

MONTHS = {
    "en": "january february march april may june july august september october november december",
    "fr": "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    "de": "januar februar märz april mai juni juli august september oktober november dezember",
    "es": "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
    "en short": "jan feb mar apr may jun jul aug sep oct nov dec",
    "en longer": "jan feb mar apr may june july aug sept oct nov dec",
    "fr short": "janv févr mars avr mai juin juil août sept oct nov déc",
    "de short": "jan feb mär apr mai jun jul aug sep okt nov dez",
    "es short": "ene feb mar abr may jun jul ago sep oct nov dic",
}


def _any_month(*lists: str) -> str:
    names = {name for each in lists for name in MONTHS[each].split()}
    return f"(?iu:{'|'.join(sorted(names, key=lambda name: (-len(name), name)))})"


LETTER = r"\p{IsLatin}\p{IsGreek}\p{IsCyrillic}\p{M}0-9"  # scripts that part words with spaces
EMAIL = rf"(?:\G|(?<![{LETTER}]))[{LETTER}][{LETTER}._%+-]*+@[{LETTER}-]+(?:\.[{LETTER}-]+)+"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
ADDRESS = rf"(?<!\.)(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)"
HEX = "[0-9a-fA-F]{1,4}"
LONG_ADDRESS = (
    r"(?<![\w:.])(?=[23fF][0-9a-fA-F]{3}:)"
    rf"(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}}|(?:{HEX}:){{1,7}}:)(?![\w:])"
)
SOCIAL_SECURITY = r"(?<!\d-)(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?!-?\d)"

# How many characters an international bank account number (IBAN) has, by country.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC",
}
IBAN = r"(?<![A-Za-z\d])(?=[A-Z]{2}\d\d)(?:%s)(?![A-Za-z\d])" % "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z\d]){{{length - 4}}}" for length, countries in IBAN_COUNTRIES.items()
)

YEAR = r"(?:1[7-9]|20)\d\d"
DAY = r"[0-3]?\d"
DATE = "|".join((
    rf"{YEAR}(?<a>[-/.])[01]?\d\k<a>{DAY}(?!\d)",
    rf"{DAY}(?<b>[-/.]){DAY}\k<b>{YEAR}(?!\d)",
    rf"(?<!\d[/.])(?:{DAY}/{DAY}/\d\d|[0-3]\d\.[0-3]\d\.\d\d)(?![/.]?\d)",
    rf"{DAY}(?:st|nd|rd|th|er|\.)?[ -](?:of |de )?{_any_month(*MONTHS)}\.?,?[ -](?:del? )?{YEAR}(?!\d)",
))
MONTH_FIRST = rf"(?<!\p{{L}})(?=[JFMASONDjfmasond]){_any_month('en', 'en short', 'en longer')}\.? {DAY}(?:st|nd|rd|th)?,? {YEAR}(?!\d)"
DATE_PART = rf"\d+(?:st|nd|rd|th|er)?|{_any_month(*MONTHS)}"

GAP = r"(?:[ ./-]| ?\(|\)[ ./-]?)?"
PHONE_WORD = r"(?iu:phone|tel|telephone|téléphone|telefon|teléfono|mobile|móvil|cell|handy|fax)"
PHONE = "|".join((
    r"\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    r"1[ .-]?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)",
    rf"\+[2-9](?:{GAP}\d){{6,13}}\d(?!\d)",
    rf"00(?=\d{{1,3}}[ ./(-])[1-9](?:{GAP}\d){{7,11}}\d(?!\d)",
    r"\([2-9]\d\d\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    r"(?<!\d[.-])[2-9]\d\d[ ./-]\d{3}[ .-]\d{4}(?!\d)",
    rf"(?<!\d[.-])(?=\(|\d{{2,5}}[ ./-]\d)\(?0[1-9](?:{GAP}\d){{6,8}}\d(?!\d)",
    rf"(?<={PHONE_WORD}[.:]{{0,2}} ?)\(?\d(?:{GAP}\d){{5,10}}\d(?!\d)",
))
CARD = "|".join((
    r"\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}(?:[ -]\d{1,3})?(?!\d)",
    r"(?<!\d\.)[1-9]\d{12,18}(?!\d)",
    r"[1-9]\d{3}(?:[ -]\d{6}[ -]\d{4,5}|[ -]\d{4}[ -]\d{5}|(?:[ -]\d{3}){3})(?!\d)",
))
ANY_FORM = rf"{EMAIL}|{LONG_ADDRESS}|(?=[\d+(])(?<!\d)(?:{ADDRESS}|{DATE}|{SOCIAL_SECURITY}|{PHONE}|{CARD})|{MONTH_FIRST}|{IBAN}"


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, the ``text`` of each row with pseudonyms in it, and ``replaced``, how many there are.

    * A card number has 13 to 19 digits, and its check digit is right; so is its pseudonym's.
    * A date has year, month and day, in figures or with the month's name in English, French, German
      or Spanish, and the calendar has it.  Years are 1700 to 2099, or two digits after strokes or
      dots.  All notations of a day with a full year get the same new day.  With strokes, the month
      comes first if it can; otherwise the day does.
    * A telephone number starts with + or 00 and a country code, or is grouped as in North America or
      after a leading 0, or follows a word like "phone".  Its country code, leading 0 and next digit
      stay, so its national and international notations get the same new digits.  Other digits
      without such a sign can be any number, and stay.
    * The parts of a network address are at most 255.  Of a long one (IPv6) the first two groups, the
      provider's, stay, and all notations get the same new one, with eight groups.
    * A United States social security number is written with hyphens, and no part is out of use.
    * An international bank account number has its country's length and a right check number; so has
      its pseudonym.  The country, letters and all but the last 18 digits stay.
    * The name in an e-mail address has no numeric format to stay in; it becomes twelve letters that
      follow from the address and the key.

    Numbers that fail their test stay.  A null text stays null, with 0 replaced.  Who has the ``key``
    can undo the permutations.
    """
    found = F.regexp_extract_all("text", F.lit(ANY_FORM), 0)
    parts = docs.select("doc_id", "text", F.split("text", ANY_FORM, -1).alias("between"), found.alias("found"))
    new = parts.withColumn("new", F.transform("found", lambda value: pseudonym(value, key)))
    changed = F.zip_with("found", "new", lambda a, b: (a != b).cast("int"))
    count = F.aggregate(changed, F.lit(0), lambda total, one: total + one)
    text = _woven(F.col("between"), F.col("new"))
    return new.select("doc_id", text.alias("text"), F.coalesce(count, F.lit(0)).alias("replaced"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, or the value itself if it isn't valid."""
    octets = F.split(value, r"\.")
    packed = sum((octets[i].cast("long") * 256 ** (3 - i) for i in range(1, 4)), octets[0].cast("long") * 256**3)

    def by_digits(digits: Column) -> Column:
        abroad = value.startswith("+") | (value.startswith("00") & (F.length(digits) < 16))
        phone = abroad | (F.length(digits) < 13)
        new = F.when(phone, _phone(value, digits, key)).otherwise(_card(value, digits, key))
        return _with(new, lambda n: F.when(n.isNull(), value).otherwise(_written_like(value, n)))

    return (
        F.when(F.contains(value, F.lit("@")), _email(value, key))
        .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), _address(feistel(packed, 1 << 16, 1 << 16, key)))
        .when(F.contains(value, F.lit(":")), F.coalesce(_long_address(value, key), value))
        .when(value.rlike(rf"^(?:{DATE}|{MONTH_FIRST})$"), F.coalesce(_date(value, key), value))
        .when(value.rlike(rf"^{SOCIAL_SECURITY}$"), _social_security(value, key))
        .when(value.rlike("^[A-Z]"), F.coalesce(_bank_account(value, key), value))
        .otherwise(_with(F.regexp_replace(value, r"\D", ""), by_digits))
    )


def feistel(value: Column, left: int | Column, right: int | Column, key: str) -> Column:
    """Permute the numbers from 0 to ``left * right - 1``.

    The number is split in two.  In turns, each part is moved round its range by a keyed hash of the
    other.  Every turn can be undone, so no two numbers meet.
    """

    def moved(part: Column, size: int | Column, other: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("/", F.lit(key), F.lit(left), F.lit(right), turn, other), 256)
        return (part + F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")) % size

    def take_turn(parts: Column, turn: Column) -> Column:
        a, b = parts["a"], parts["b"]
        return F.struct(
            F.when(turn % 2 == 1, moved(a, left, b, turn)).otherwise(a).alias("a"),
            F.when(turn % 2 == 0, moved(b, right, a, turn)).otherwise(b).alias("b"),
        )

    rest = (value % right).cast("long")
    parts = F.struct(F.round((value - rest) / right).cast("long").alias("a"), rest.alias("b"))
    turns = F.array(*(F.lit(i) for i in range(1, TURNS + 1)))
    return F.aggregate(turns, parts, take_turn, lambda p: p["a"] * right + p["b"])


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` worked out once."""
    return F.transform(F.array(value), then)[0]


def _woven(between: Column, values: Column) -> Column:
    """``values`` put into the gaps of ``between``, which is one longer."""
    return F.array_join(F.zip_with(between, values, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")


def _permuted(digits: Column, key: str) -> Column:
    """Up to 18 digits, permuted among those of the same length."""
    length = F.length(digits)
    half = F.floor(length / 2).cast("int")
    left, right = (F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long") for n in (half, length - half))
    sizes = F.struct(left.alias("left"), right.alias("right"))
    moved = _with(sizes, lambda size: feistel(digits.cast("long"), size["left"], size["right"], key))
    return F.lpad(moved.cast("string"), length, F.lit("0"))


def _phone(value: Column, digits: Column, key: str) -> Column:
    """The digits with new ones after country code, leading 0 and the next digit."""
    code = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
    kept = (
        F.when(value.startswith("+"), F.regexp_extract(digits, rf"^{code}0?\d", 0))
        .when(value.startswith("00"), F.regexp_extract(digits, rf"^00{code}0?\d", 0))
        .when(F.length(digits) == 11, F.regexp_extract(digits, r"^[01]?\d", 0))
        .otherwise(F.regexp_extract(digits, r"^0?\d", 0))
    )
    return _with(kept, lambda k: F.concat(k, _permuted(F.substr(digits, F.length(k) + 1), key)))


def _check_sum(digits: Column) -> Column:
    """The Luhn sum of up to 19 digits: every other digit, from the last but one, counts double."""
    backwards = F.rpad(F.reverse(digits), 19, "0")
    doubled = [F.substring(backwards, i, 1).cast("int") * (2 - i % 2) for i in range(1, 20)]
    return sum((d - F.when(d > 9, 9).otherwise(0) for d in doubled), F.lit(0))


def _card(value: Column, digits: Column, key: str) -> Column:
    """The digits of another card; null if the check digit is wrong.

    One to three digits after four groups of four can belong to the card or be another number.
    """
    first = F.substring(digits, 1, 16)
    apart = value.rlike(r"[ -]\d{1,3}$") & (F.length(digits) > 16) & (_check_sum(first) % 10 == 0)

    def new(card: Column) -> Column:
        payload = _permuted(F.substr(card, F.lit(1), F.length(card) - 1), key)
        whole = _with(payload, lambda p: F.concat(p, ((10 - _check_sum(F.concat(p, F.lit("0"))) % 10) % 10).cast("string")))
        return F.when(_check_sum(card) % 10 == 0, F.concat(whole, F.substr(digits, F.length(card) + 1)))

    return _with(F.when(apart, first).otherwise(digits), new)


def _address(number: Column) -> Column:
    return F.concat_ws(".", *(F.shiftright(number, 8 * i).bitwiseAND(255) for i in (3, 2, 1, 0)))


def _long_address(value: Column, key: str) -> Column:
    """Another address of the same provider; null if there aren't eight groups.

    The other six groups are permuted two by two, so addresses of one network stay together.
    """
    sides = F.split(F.lower(value), "::")
    left, right = (F.filter(F.split(F.coalesce(F.get(sides, i), F.lit("")), ":"), lambda group: group != "") for i in (0, 1))
    zeros = F.array_repeat(F.lit("0"), F.when(F.size(sides) == 2, 8 - F.size(left) - F.size(right)).otherwise(0))

    def moved(groups: Column) -> Column:
        def pair(i: int) -> Column:
            number = F.conv(groups[i], 16, 10).cast("long") * 65536 + F.conv(groups[i + 1], 16, 10).cast("long")
            return _with(feistel(number, 1 << 16, 1 << 16, f"{key}/{i}"), lambda n: F.concat_ws(
                ":", F.lower(F.hex(F.shiftright(n, 16))), F.lower(F.hex(n.bitwiseAND(65535)))
            ))

        provider = F.regexp_replace(groups[1], "^0+(?=.)", "")
        return F.when(F.size(groups) == 8, F.concat_ws(":", groups[0], provider, pair(2), pair(4), pair(6)))

    return _with(F.concat(left, zeros, right), moved)


def _social_security(value: Column, key: str) -> Column:
    """Another number in use: areas 1 to 899 without 666, groups from 1 and serials from 1."""
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    number = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1

    def written(n: Column) -> Column:
        front = F.floor(n / 9999)
        area = F.floor(front / 99) + 1
        return F.format_string("%03d-%02d-%04d", area + F.when(area > 665, 1).otherwise(0), front % 99 + 1, n % 9999 + 1)

    return _with(feistel(number, 898 * 99, 9999, key), written)


def _bank_account(value: Column, key: str) -> Column:
    """Another account number of the same country and form; null if the check number is wrong."""

    def remainder(account: Column) -> Column:
        """By 97, of the account with its first four characters last and letters as 10 to 35."""
        turned = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
        digits = F.transform(F.split(turned, ""), lambda c: F.conv(c, 36, 10).cast("int"))
        return F.aggregate(digits, F.lit(0), lambda rest, d: (rest * F.when(d > 9, 100).otherwise(10) + d) % 97)

    def new(account: Column) -> Column:
        digits = F.regexp_replace(F.substr(account, F.lit(5)), r"\D", "")
        kept = F.greatest(F.length(digits) - 18, F.lit(0))
        moved = F.concat(F.substr(digits, F.lit(1), kept), _permuted(F.substr(digits, kept + 1), key))
        form = F.concat(F.substring(account, 1, 2), F.lit("00"), F.substr(account, F.lit(5)))
        other = _with(F.concat(F.lit("00"), moved), lambda d: _written_like(form, d))
        check = _with(other, lambda a: F.lpad((98 - remainder(a)).cast("string"), 2, "0"))
        whole = _with(F.concat(check, moved), lambda d: _written_like(value, d))
        return F.when(remainder(account) == 1, whole)

    return _with(F.replace(value, F.lit(" "), F.lit("")), new)


def _date(value: Column, key: str) -> Column:
    """Another day in the same notation; null if the calendar has no such day."""
    every, german = (F.lit(" ".join(x).split()) for x in (MONTHS.values(), (MONTHS["de"], MONTHS["de short"])))
    names = F.when(value.rlike(r"^\d+\. "), german).otherwise(every)

    def number(part: Column) -> Column:
        return F.regexp_extract(part, r"^\d*", 0).try_cast("int")

    def read(parts: Column) -> Column:
        """Which part is the year, the month and the day."""
        a, b = number(parts[0]), number(parts[1])
        month_first = a.isNull() | ((a <= 12) & (F.contains(value, F.lit("/")) | (b > 12)))
        order = F.when(a > 99, F.lit([0, 1, 2])).when(month_first, F.lit([2, 0, 1])).otherwise(F.lit([2, 1, 0]))
        return _with(order, lambda at: F.struct(
            at.alias("at"), parts[at[0]].alias("year"), parts[at[1]].alias("month"), parts[at[2]].alias("day"),
            (F.array_position(names, F.lower(parts[at[1]])) - 1).cast("int").alias("name"),
        ))

    def dated(old: Column) -> Column:
        month = F.when(old["name"] >= 0, old["name"] % 12 + 1).otherwise(number(old["month"]))
        short = F.length(old["year"]) == 2
        year = F.when(short, F.concat(F.lit("20"), old["year"])).otherwise(old["year"])
        day = F.concat_ws("-", year, month, number(old["day"])).try_cast("date")
        return _with(F.struct(day.alias("day"), short.alias("short")), lambda x: _another_day(x["day"], x["short"], key))

    def written(old: Column, new: Column) -> Column:
        """The new day's parts in the order and style of the old one's."""
        month, day, d = old["month"], old["day"], F.dayofmonth(new)
        width = F.when((old["name"] < 0) & (F.length(month) == 2) & (F.length(day) == 2) | day.startswith("0"), 2).otherwise(1)
        name = F.get(names, old["name"] - old["name"] % 12 + F.month(new) - 1)
        cased = F.when(month == F.lower(month), name).when(month == F.upper(month), F.upper(name)).otherwise(F.initcap(name))
        english = F.when(d.isin(1, 21, 31), "st").when(d.isin(2, 22), "nd").when(d.isin(3, 23), "rd").otherwise("th")
        ending = F.when(day.rlike("(?:st|nd|rd|th)$"), english).when(day.endswith("er") & (d == 1), "er").otherwise("")

        def figures(n: Column) -> Column:
            return F.lpad(n.cast("string"), F.greatest(width, F.length(n.cast("string"))), F.lit("0"))

        texts = F.array(
            F.substring(F.year(new).cast("string"), -F.length(old["year"]), F.length(old["year"])),
            F.when(old["name"] >= 0, cased).otherwise(figures(F.month(new))),
            F.concat(figures(d), ending),
        )
        return _with(texts, lambda t: F.transform(F.lit([0, 1, 2]), lambda i: t[(F.array_position(old["at"], i) - 1).cast("int")]))

    parts = F.regexp_extract_all(value, F.lit(DATE_PART), 0)
    new = _with(_with(parts, read), lambda old: _with(dated(old), lambda day: F.when(day.isNotNull(), written(old, day))))
    return _with(new, lambda n: F.when(n.isNotNull(), _woven(F.split(value, DATE_PART, -1), n)))


def _another_day(day: Column, short: Column, key: str) -> Column:
    """Another day of the same 400 years, or 100 if the year is ``short``.

    Days up to the 12th stay up to the 12th and later ones later, so that it is as clear as before
    which number is the month: a day is moved on until it is on its side again.
    """
    first = F.when(short, F.lit("2000-01-01")).otherwise(F.lit("1700-01-01")).cast("date")
    left, right = F.when(short, 75).otherwise(189), F.when(short, 487).otherwise(773)  # their product is the number of days

    def move(n: Column, turn: Column) -> Column:
        back = (F.dayofmonth(F.date_add(first, n.cast("int"))) <= 12) == (F.dayofmonth(day) <= 12)
        return F.when((turn > 1) & back, n).otherwise(feistel(n, left, right, key))

    moved = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), F.date_diff(day, first).cast("long"), move)
    return F.date_add(first, moved.cast("int"))


def _email(value: Column, key: str) -> Column:
    digest = F.sha2(F.concat_ws("/", F.lit(key), F.lower(value)), 256)
    name = F.translate(F.substring(digest, 1, 12), "0123456789", "ghijklmnop")
    return F.concat(name, F.lit("@"), F.substring_index(value, "@", -1))


def _written_like(value: Column, digits: Column) -> Column:
    """``digits`` in the places where ``value`` has its digits."""

    def at(i: Column) -> Column:
        place = F.length(F.regexp_replace(F.substr(value, F.lit(1), i), r"\D", ""))
        char = F.substr(value, i, F.lit(1))
        return F.when(char.rlike(r"\d"), F.substr(digits, place, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), at), "")
