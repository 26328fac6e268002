"""Parse SPDX licence expressions with the shunting-yard algorithm and evaluate their licence category."""

import re
from collections.abc import Sequence

# Licence categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "non_commercial",
    "unknown",
    "proprietary",
)

# Licence families (SPDX identifier prefixes) by category.
FAMILIES = {
    "public_domain": ("cc0", "unlicense"),
    "permissive": (
        "0bsd",
        "apache",
        "artistic",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "psf",
        "zlib",
    ),
    "weak_copyleft": ("cddl", "epl", "lgpl", "mpl"),
    "copyleft": ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    "non_commercial": ("cc-by-nc", "cc-by-nc-nd", "cc-by-nc-sa"),
    "proprietary": ("all-rights-reserved", "cc-by-nd"),
}

# Licence exceptions that allow linking against copyleft code.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "linux-syscall-note",
    "llvm-exception",
)

_RANKS = {
    family: LICENSE_CATEGORIES.index(category)
    for category, families in FAMILIES.items()
    for family in families
}
_FAMILY = re.compile(
    f"(?:{'|'.join(sorted(_RANKS, key=len, reverse=True))})(?=$|[-+]|v?[0-9])"
)
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[^\s()]+")


def get_license_family(identifier: str) -> str:
    """Return the family of a lower-case identifier (``gpl`` for ``gpl-2.0-only``), or ``other`` if unknown."""
    match = _FAMILY.match(identifier)
    return match[0] if match else "other"


def leading_expression(text: str) -> str:
    """Extract the expression at the start of ``text``, dropping any trailing prose on the same line.

    Stops at the end of a sentence, or where a complete expression is followed by words that name no licence.
    An upper-case operator always continues the expression; a lower-case one does so before an identifier.
    """
    tokens, depth = list(_TOKEN.finditer(text)), 0
    for index, token in enumerate(tokens):
        depth += (token[0] == "(") - (token[0] == ")")
        if depth or token[0].lower() in _PRECEDENCE:
            continue
        if token[0].endswith(".") or not _continues_expression(
            *(lookahead[0] for lookahead in tokens[index + 1 : index + 3])
        ):
            return text[: token.end()].rstrip(".")
    return text


def to_postfix(expression: str) -> list[str]:
    """Parse an expression into lower-case postfix tokens. WITH binds tightest, then AND, then OR.

    Raises:
        ValueError: If the expression is malformed.
    """
    output, operator_stack = [], []
    expects_operand = True
    for token in _TOKEN.findall(expression.lower()):
        if expects_operand == (token in _PRECEDENCE or token == ")"):
            raise ValueError(f"unexpected {token!r}")
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                raise ValueError("unmatched ')'")
            operator_stack.pop()
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        else:
            output.append(token)
            expects_operand = False
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression is cut off")
    return output + operator_stack[::-1]


def evaluate(postfix: Sequence[str]) -> tuple[str, set[str]]:
    """Return the least restrictive category that satisfies an expression, and the licence families it references.

    OR takes the less restrictive operand and AND the more restrictive. WITH a linking exception
    downgrades copyleft to weak copyleft.
    """
    stack = []
    for token in postfix:
        if token not in _PRECEDENCE:
            family = get_license_family(token)
            stack.append(
                (
                    _RANKS.get(family, LICENSE_CATEGORIES.index("unknown")),
                    {family},
                    token,
                )
            )
            continue
        (right_rank, right_families, exception), (left_rank, families, _) = (
            stack.pop(),
            stack.pop(),
        )
        if token == "with":
            exception_applies = LICENSE_CATEGORIES[
                left_rank
            ] == "copyleft" and exception.startswith(LINKING_EXCEPTIONS)
            stack.append(
                (
                    (
                        LICENSE_CATEGORIES.index("weak_copyleft")
                        if exception_applies
                        else left_rank
                    ),
                    families,
                    token,
                )
            )
        else:
            stack.append(
                (
                    (
                        min(left_rank, right_rank)
                        if token == "or"
                        else max(left_rank, right_rank)
                    ),
                    families | right_families,
                    token,
                )
            )
    rank, families, _ = stack.pop()
    return LICENSE_CATEGORIES[rank], families


def _continues_expression(first: str = "", second: str = "") -> bool:
    """Return whether the two lookahead tokens extend an already complete expression."""
    if first.lower() not in _PRECEDENCE:
        return (
            get_license_family((second if first == "(" else first).lower()) != "other"
        )
    word = second.rstrip(".")
    return (
        first.isupper()
        or not (word.isalpha() and word.islower())
        or get_license_family(word) != "other"
    )
