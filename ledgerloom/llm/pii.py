"""Personal data in documents: exact patterns, and a conditional random field for what they miss.

The patterns find e-mail and IP addresses, payment cards and international phone numbers.  The field
reads every word and adds addresses and numbers written in other ways, with or without digits.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import keyed_texts, slices, table
from .crf import EDGES, WORD, Crf

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, index of the kind, end

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Each pattern starts at the first digit of a run: later digits of it can't match where that fails.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Made-up lines, marked as the field shall read them; the names and numbers belong to nobody.
LABELLED = """
call me on [phone|(017) 555-7713] after nine
phone [phone|555-771-1234] or write
tel [phone|0171 555 7713] for the office
mobile: [phone|0151-5550-1234] weekdays
my phone number is [phone|555 019 2277] thanks
fax [phone|(030) 555 0192] is gone
ring [phone|001 217 555 0143] at home
phone [phone|2175550143] today
tel. [phone|0217/555-0143] please
contact [phone|(212) 555-0188] or [phone|(212) 555-0189] now
call [phone|555.010.9988] any time
write to [email|jo at mail dot example dot com] soon
mail [email|lee.fox (at) example.com] about it
email [email|kim(at)example.org] first
send it to [email|sam @ example.org] today
e-mail: [email|pat@example] inside
write to [email|anna at post dot example dot net] for details
you can reach me at [email|peter at firm dot example dot co dot uk] today
[email|maria.lopez (at) example.org] answers
ask [email|tom.hill(at)example.com] or [email|sue(at)mail.example.net] about it
contact: [email|info at example dot com] or the desk
[email|nina dot berg at example dot org] is my address
my address is [email|j.smith at example.com] thanks
for questions [email|carl (at) web (dot) example (dot) org] is there
mail [email|root@localhost] for logs
card [card|4111 1111 1111 1112] was refused
my card number is [card|5500-0000-0000-0005] ok
visa [card|4012888888881882] expired
pay with card [card|3714 496353 98432] now
credit card [card|6011000990139425] lost
address [ip|2001:db8:0:0:8:800:200c:417a] answered
host [ip|fe80::1ff:fe23:4567:890a] is down
ip [ip|2001:db8::1] blocked
server at [ip|2001:db8:85a3::8a2e:370:7334] failed
order 20394857 left on 12 May 2021
the meeting is at 10:30 on 2021-05-12 again
version 2.14.3 fixes 17 bugs
pages 120-134 of volume 12
it cost 1,299.00 in 2019 and 1,450.00 later
about 3000000 people in 1950
isbn 978-3-16-148410-0 is a book
room 212 on floor 3
build 2021051201 passed in 340 ms
commit 9fceb02d0ae598e95dc970b74767f19372d61af8 broke it
invoice 4711-2021-0099 is due
see section 4.2.1 and 4.2.2 for more
id 1234567890123456 in table 7
row 17 | 204 | 3391 | 12 | 99
token = "f3ef4d6b2755a36d7d9c25bd72c4d5f67e061fda" is set
license 4.0 or version 3 holds
follow @someone and @others there
meet @ noon or 5 pm
from 1914 to 1918 and 1939 to 1945
the ratio was 3:4 or 16:9
5 of 10 and 7 of 12 agreed
serial 8800 1234 5678 on the back
between 100 000 and 200 000 items
paragraph 12 of act 1998
the sum 4957 8236 1200 is odd
number 2669109448945250 on the list
he looked at the dot on the map and mail came at noon
they met at the station and stayed at home
write to the office or mail a letter to us
the report is at www.example.com for all to read
she was at work. At night the town is quiet
put a dot at the end of the line
THE DOORS ARE OPEN!! COME IN!!
send the letter to Anna Berg at the bank
phone or write to us, the address is on the card
""".strip().splitlines()


def luhn(digits: str) -> bool:
    odd = [int(d) for d in reversed(digits)]
    return (sum(odd[::2]) + sum(sum(divmod(2 * d, 10)) for d in odd[1::2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[Span]:
    """What the patterns find, by start and then kind."""
    out = [(a, 0, b) for a, b in emails(text)]
    out += [(m.start(), 1, m.end()) for m in IP.finditer(text)
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() < 40 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    if "+" in text:
        out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
                if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out)


def learned_spans(field: Crf, texts: list[str]) -> list[list[Span]]:
    """What the field finds in each text, before the patterns' spans are left out."""
    out: list[list[Span]] = []
    for text, labels in zip(texts, field.decode([text.split() for text in texts])):
        own: list[Span] = []
        places = [m.span() for m in WORD.finditer(text)] if labels else []
        for k, label in labels:
            if label[0] == "B":
                own.append((places[k][0], KINDS.index(label[2:]), places[k][1]))
            else:
                own[-1] = (*own[-1][:2], places[k][1])
        out.append([trimmed(text, *s) for s in own])
    return out


def trimmed(text: str, start: int, kind: int, end: int) -> Span:
    while start < end and text[start] in EDGES:
        start += 1
    while end > start and text[end - 1] in EDGES:
        end -= 1
    return start, kind, end


def all_spans(field: Crf, texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
    """Per text the patterns' spans, and those with the field's added where they overlap none."""
    for text, added in zip(texts, learned_spans(field, texts)):
        base = base_spans(text)
        free = [s for s in added if s[0] < s[2] and not any(a < s[2] and s[0] < b for a, _, b in base)]
        yield base, sorted(base + free)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def personal_data(docs: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """Per document: doc_id, a count per kind, a digest of the patterns' spans, and all spans.

    Spans are ``kind:start:end`` in code points, by start.  NULL and empty texts have none; repeated
    rows are read each.  ``labelled`` lines (``call [phone|555 0100]``) train the field anew.
    """
    field = docs.sparkSession.sparkContext.broadcast(Crf(labelled or LABELLED))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts, digests, spans = [[] for _ in KINDS], [], []
            for base, every in all_spans(field.value, part.column("text").to_pylist()):
                for k, own in enumerate(counts):
                    own.append(sum(s[1] == k for s in base))
                digests.append(hashlib.sha256(written(base).encode()).hexdigest())
                spans.append(written(every))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array(digests), pa.array(spans)],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return keyed_texts(docs).mapInArrow(run, "doc_id long, n_email long, n_ip long, n_card long, "
                                             "n_phone long, base_sha256 string, spans string")


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers."""
    return personal_data(table(spark, root, "documents"))


def redacted(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with each piece of personal data replaced by its kind, as in ``[PHONE]``.

    All columns and rows stay; NULL texts stay NULL.
    """
    field = docs.sparkSession.sparkContext.broadcast(Crf(LABELLED))

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(iter([pa.RecordBatch.from_arrays([texts.cast(pa.string())], names=["text"])])):
            own = part.column("text").to_pylist()
            for text, (_, every) in zip(own, all_spans(field.value, [text or "" for text in own])):
                parts, end = [], 0
                for a, k, b in every:
                    if b > end:
                        parts += (text[end:max(a, end)], f"[{KINDS[k].upper()}]")
                        end = b
                out.append(text and "".join(parts) + text[end:])
        return pa.array(out, pa.string())

    return docs.withColumn(text_column, clean(F.col(text_column)))
