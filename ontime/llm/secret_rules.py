"""Secret detection rules. Rules are versioned by content hash, so editing one invalidates its stored results."""

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property


@dataclass(frozen=True)
class Rule:
    """A regex valid in both ``re`` and RE2. Matches need at least ``min_length`` characters in capture ``group``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @cached_property
    def version(self) -> str:
        """The content hash that identifies this rule definition."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end of each leftmost non-overlapping match. Case folding is ASCII-only."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        )


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common keys and tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("jwt", r"\beyJ\w{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"\bBearer [\w.~+/-]{24,}=*"),
    Rule("url_login", r"://[^\s:/@]+:[^\s/@]+@"),
)
