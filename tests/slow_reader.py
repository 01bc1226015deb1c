"""Character-by-character reference parser for semicolon-delimited text."""

from careatlas.functions.delimited import MISSING_TOKENS


def parse_records(content):
    """Parse file content into records, each a list of fields, or return None if it is malformed."""
    records = []
    fields = []
    field = ""
    state = "start"
    for character in content.removeprefix("\N{BYTE ORDER MARK}") + "\n":
        if state == "quoted":
            state, field = (
                ("closed", field) if character == '"' else (state, field + character)
            )
        elif character == '"' and state != "plain":
            state, field = "quoted", field + ('"' if state == "closed" else "")
        elif character == ";":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif character in "\r\n":
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        else:
            state, field = "plain", field + character
    if state == "quoted" or any(len(record) > len(records[0]) for record in records):
        return None
    return records


def get_field(record, position):
    return (
        record[position]
        if position < len(record) and record[position] not in MISSING_TOKENS
        else None
    )
