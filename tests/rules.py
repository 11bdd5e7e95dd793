"""Plain-Python statements of the record rules, used as brute-force oracles in tests.

These work one string at a time with Python's own regex and csv modules, so
they are an independent check of the Spark expressions.
"""

from __future__ import annotations

import csv
import io
import re

FIELDS = [
    "title", "creator", "type", "publisher", "date", "language", "format",
    "relation", "rights", "identifier", "description", "subject",
    "coverage", "contributor", "source",
]
KEYS = [f.capitalize() for f in FIELDS]


def split_catalogue_line(line: str):
    """('empty'|'malformed'|'record', raw fields) by scanning the line once."""
    if line == "":
        return "empty", None
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return "malformed", None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            k = line.find("\t", j)
            end = n if k < 0 else k
            fields.append("".join(buf) + line[j:end])
        else:
            k = line.find("\t", i)
            end = n if k < 0 else k
            fields.append(line[i:end])
        if end >= n:
            return "record", fields
        i = end + 1


def tagged_record(fields):
    vals = [(fields[i] if i < len(fields) else None) for i in range(15)]
    return [None if v == "" else v for v in vals]


def untag(v):
    if v is None:
        return None
    return v.split(":", 1)[1] if ":" in v else ""


def prefix_of(file_name: str) -> str:
    m = re.search(r"([0-9]{2})\.txt$", file_name)
    if m:
        return m.group(1)
    stem = re.sub(r"(?<=.)\.[^.]*$", "", file_name)
    return stem


TAGS = ("[microform]", "[illustrated]", "[a novel]", "[plates]")
DROPPED_WORDS = {"n", "nos", "ed", "vol", "vols", "volume", "volumes"}


def _digits(text, at):
    """End of the run of at most four digits that starts at ``at``."""
    end = at
    while end < min(len(text), at + 4) and text[end].isdecimal():
        end += 1
    return end


def strip_metadata(title):
    """Walk the title: skip tags, then volume words, then numbers and their ranges."""
    if title is None:
        return None
    text, left, at = title.lower(), "", 0
    while at < len(text):
        tag = next((t for t in TAGS if text.startswith(t, at)), "")
        left += "" if tag else text[at]
        at += len(tag) or 1
    words, word = [], ""
    for char in left + "\0":
        if char.isalnum() or char == "_":
            word += char
        else:
            words += ["" if word in DROPPED_WORDS else word, char]
            word = ""
    text, left, at = "".join(words)[:-1], "", 0
    while at < len(text):
        end = _digits(text, at)
        if end == at:
            left, at = left + text[at], at + 1
            continue
        after = end + len(text[end:]) - len(text[end:].lstrip(" "))
        if text[after : after + 1] == "-":
            second = after + 1 + len(text[after + 1 :]) - len(text[after + 1 :].lstrip(" "))
            end = max(end, _digits(text, second)) if _digits(text, second) > second else end
        at = end
    result, gap = "", ""
    for char in left + "\0":
        if char.isspace():
            gap += char
        else:
            result, gap = result + (" " if len(gap) > 1 else gap) + char, ""
    return result[:-1].strip()


def clean_title(title):
    """The words of a stripped title: ASCII letters and digits, everything else parts them."""
    if title is None:
        return None
    text = strip_metadata(title).replace("&amp;", "&").replace("&", "and")
    kept = [c if c.isascii() and c.isalnum() else " " for c in text if c not in "'`"]
    return " ".join("".join(kept).split()).lower()


def year_mentions(date):
    """Read the date from left to right: circa years, questioned years, then any four digits."""
    found, at, text = [], 0, date or ""

    def year(place):
        part = text[place : place + 4]
        return int(part) if len(part) == 4 and part.isascii() and part.isdigit() else None

    while at < len(text):
        heads = [h + gap for h in ("circa", "ca.", "ca", "c") for gap in (" ", "") if text.startswith(h + gap, at)]
        head = next((h for h in heads if year(at + len(h)) is not None), None)
        if head:
            found.append((year(at + len(head)), None, None))
            at += len(head) + 4
        elif year(at) is not None:
            asked = text[at + 4 : at + 5] == "?"
            found.append((None, year(at), None) if asked else (None, None, year(at)))
            at += 5 if asked else 4
        else:
            at += 1
    return found


def year_span(date):
    ms = year_mentions(date)
    circa = [c for c, _, _ in ms if c is not None]
    quest = [q for _, q, _ in ms if q is not None]
    unq = [u for _, _, u in ms if u is not None]
    vals = ([quest[0]] if quest else []) + ([circa[0]] if circa else []) + unq
    if not vals:
        return None, None
    return min(vals), max(vals)


def parse_delivery(lines: list[str]):
    """Header and data records of one delivery (lines in order), Python csv semantics."""
    cleaned = [ln[:-1] if ln.endswith("\r") else ln for ln in lines]
    if cleaned and cleaned[0].startswith("﻿"):
        cleaned[0] = cleaned[0][1:]
    rows = list(csv.reader(io.StringIO("\n".join(cleaned), newline="")))
    header = rows[0] if rows else []
    data = [r for r in rows[1:] if r != []]
    return header, data


REQUIRED = ["Register Year", "Register Block", "Page in PDF", "Line number", "Book Title", "Publisher"]
