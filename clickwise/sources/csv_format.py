"""The CSV dialect of every reader and writer: a header, doubled quotes and ISO timestamps.

A value with a comma, quote or line break is quoted, and a quote in it is
doubled, as spreadsheet programs and other CSV libraries do. Spark's own default
escapes quotes with a backslash, which would shift the columns of such files.
"""

READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
