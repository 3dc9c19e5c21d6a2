"""Reads batch documents character by character, without patterns, to check the Spark parsing row by row."""

import datetime as dt

BLANKS = "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0"
MARK = "[PACKAGE_TYPE_"


def _values(section):
    """What follows `word=` on each line; a later line with the same word wins."""
    found = {}
    for line in section.split("\n"):
        for at, char in enumerate(line):
            start = at
            while char == "=" and start and (line[start - 1].isalnum() or line[start - 1] == "_"):
                start -= 1
            if start < at:
                found[line[start:at]] = line[at + 1:]
                break
    return found


def _mark_end(text, at):
    """Where the section mark that begins at `at` ends, or None if there is none."""
    if not text.startswith(MARK, at):
        return None
    end = at + len(MARK)
    while text[end:end + 1] in tuple("0123456789"):
        end += 1
    return end + 1 if end > at + len(MARK) and text[end:end + 1] == "]" else None


def _skip_blanks(text, at):
    while at < len(text) and text[at] in BLANKS:
        at += 1
    return at


def _package_sections(text):
    at = 0
    while at < len(text):
        inside = _mark_end(text, at)
        if inside is None:
            at += 1
            continue
        start = at = _skip_blanks(text, inside)
        while at < len(text) and not (text[at] == "\n" and _mark_end(text, _skip_blanks(text, at))):
            at += 1
        yield text[start:at]


def _day(text):
    parts = (text or "").strip(BLANKS).split("/")
    digits = all(p and all(c in "0123456789" for c in p) for p in parts)
    if not digits or [len(p) > 2 for p in parts] != [False, False, True] or len(parts[2]) != 4:
        return None
    try:
        return dt.datetime(int(parts[2]), int(parts[1]), int(parts[0]))
    except ValueError:
        return None


def _clock(text):
    text = (text or "").strip(BLANKS)
    if len(text) != 6 or any(c not in "0123456789" for c in text):
        return None
    pairs = [text[:2], text[2:4], text[4:]]
    return ":".join(pairs) if pairs[0] < "24" and max(pairs[1:]) < "60" else None


def _number(text, whole):
    """The number, 0 for a missing one, or None for text that isn't a valid number."""
    if not text:
        return 0
    bare = text.strip(BLANKS)
    head, dot, tail = bare[bare[:1] in ("+", "-"):].partition(".")
    if not head or any(c not in "0123456789" for c in head + tail) or (whole and dot):
        return None
    value = int(bare) if whole else float(bare)
    return value if not whole or -2**31 <= value < 2**31 else None


def parse(content):
    """(header, package lines, first bad (section, key, value) or None)."""
    text = content.decode("latin-1").replace("\r\n", "\n").replace("\r", "\n")
    _, _, rest = text.partition("[SHIPMENT_BATCH]")
    said = _values(rest.partition("\n[PACKAGE_TYPE")[0])
    header = {column: said.get(key) or "" for column, key in (
        ("shipment_batch_ID", "ShipmentBatchID"), ("origin_facility_ID", "OriginFacilityID"),
        ("shipment_category", "ShipmentCategory"), ("handling_class", "HandlingClass"), ("remarks", "Remarks"))}
    for event in ("Dispatch", "Completion"):
        header[event.lower() + "_date"] = _day(said.get(event + "Date") or said.get("Date"))
        header[event.lower() + "_time"] = _clock(said.get(event + "Time"))
    lines, bad = [], None
    for index, section in enumerate(_package_sections(text), start=1):
        said = _values(section)
        line = {"section_index": index}
        line |= {key: said.get(key) or "" for key in ("package_class", "routing_rules", "destination_hubs")}
        for key in ("total_weight_kg", "package_count", "load_percentage_bp"):
            line[key] = _number(said.get(key), whole=key != "total_weight_kg")
            if line[key] is None:
                bad = bad or (index, key, said[key])
        if line["total_weight_kg"] is not None:
            line["total_weight_kg"] /= 1000
        lines.append(line)
    return header, lines, bad
