"""Column expressions shared by the jobs; all evaluate inside the JVM."""

from larkspur.functions.ip import ip_number
from larkspur.functions.numbers import decimal_or_null, is_decimal_text, uniform_hash
from larkspur.functions.text import field, space_tokens
from larkspur.functions.urls import url_host, url_subject, url_teacher

__all__ = [
    "decimal_or_null",
    "field",
    "ip_number",
    "is_decimal_text",
    "space_tokens",
    "uniform_hash",
    "url_host",
    "url_subject",
    "url_teacher",
]
