"""Column-level functions.  All but the HTML reader run inside the JVM as built-in expressions."""

from tunetap.functions.device import device_name
from tunetap.functions.links import link_candidates, longest_link, link_host, link_pattern
from tunetap.functions.numbers import parse_int_strict
from tunetap.functions.text import decode_utf8, is_blank

__all__ = [
    "device_name",
    "link_candidates",
    "longest_link",
    "link_host",
    "link_pattern",
    "parse_int_strict",
    "decode_utf8",
    "is_blank",
]
