"""Simple, unoptimized reference implementations of conversation repair."""

import re
from hashlib import sha256
from itertools import product

WHITESPACE = " \t\n\x0b\x0c\r"
VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")


def find_violations(messages: list[tuple[str, str]]) -> list[str | None]:
    seen, violations = set(), []
    for role, text in messages:
        if not text.strip(WHITESPACE):
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(
                None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"
            )
        seen.add((role, text))
    return violations


def choices(role: str, violation: str | None) -> list[tuple[int, str, tuple]]:
    """Return the candidate edits for a message as (cost, audit code, resulting roles) tuples."""
    penalty = 5 if violation == "truncated" else 0
    retain_options = [
        (penalty, "K", (role,)),
        (1 + penalty, "R", ("user",)),
        (1 + penalty, "R", ("assistant",)),
    ]
    return [
        (2, "D", ()),
        *([] if violation in ("blank", "duplicate") else retain_options),
    ]


INSERTIONS = [
    (5 * n, "I" * n, roles)
    for n in range(3)
    for roles in product(("user", "assistant"), repeat=n)
]


def repair_brute_force(messages: list[tuple[str, str]]) -> tuple[int, str]:
    """Return the minimum cost and its audit string by trying every edit and up to two insertions per gap."""
    candidates = [(0, "", "")]
    for options in _iter_edit_options(messages):
        candidates = [
            (cost + edit_cost, audit + edit_codes, role_codes + _encode_roles(roles))
            for cost, audit, role_codes in candidates
            for edit_cost, edit_codes, roles in options
            if re.fullmatch("s?(ua)*u?", role_codes + _encode_roles(roles))
        ]
    return min(
        (cost, audit)
        for cost, audit, role_codes in candidates
        if VALID_ROLE_PATTERN.fullmatch(role_codes)
    )


def repair_with_dp(messages: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return the minimum cost, audit string and repaired roles using dynamic programming keyed on the last role."""
    best = {"": (0, "", ())}
    for options in _iter_edit_options(messages):
        candidates = {}
        for (last_role, (cost, audit, prefix_roles)), (
            edit_cost,
            edit_codes,
            roles,
        ) in product(best.items(), options):
            suffix = last_role + _encode_roles(roles)
            if re.fullmatch("a?(ua)*u?" if last_role == "a" else "s?(ua)*u?", suffix):
                candidates.setdefault(suffix[-1:], []).append(
                    (cost + edit_cost, audit + edit_codes, prefix_roles + roles)
                )
        best = {last_role: min(repairs) for last_role, repairs in candidates.items()}
    return min(repair for last_role, repair in best.items() if last_role in ("", "a"))


def build_report(rows: list[tuple[int | None, str, str]]) -> tuple:
    """Build the repair report for one conversation from its (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    messages = [row[1:] for row in rows]
    turns = {turn for turn, _, _ in rows} - {None}
    violations = find_violations(messages)
    role_codes = _encode_roles([role for role, _ in messages])
    cost, audit, roles = repair_with_dp(messages)
    input_texts = iter(text for _, text in messages)
    texts = [
        text
        for code in audit
        for text in ["" if code == "I" else next(input_texts)]
        if code != "D"
    ]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(violations.count, ("blank", "duplicate", "truncated")),
        sum(
            first + second not in ("su", "ua", "au")
            for first, second in zip(role_codes, role_codes[1:])
        ),
        cost,
        audit,
        sha256(
            "\n".join(
                f"{role}:{text}" for role, text in zip(roles, texts, strict=True)
            ).encode()
        ).hexdigest(),
    )


def _iter_edit_options(messages: list[tuple[str, str]]):
    for (role, _), violation in zip(messages, find_violations(messages)):
        yield INSERTIONS
        yield choices(role, violation)
    yield INSERTIONS


def _encode_roles(roles) -> str:
    return "".join(role[:1] or "?" for role in roles)
