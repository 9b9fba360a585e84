"""Repair of conversation roles at minimum cost, and rendering of the repaired turns."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpointed

#: States of the automaton: nothing said yet, or the role of the latest message.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
#: Which message may follow which.
LEGAL = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
#: Other names that datasets give to the same roles.
SAME_ROLE = {"developer": "system", "human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant",
             "model": "assistant", "ai": "assistant"}
_FAR = float("inf")


@dataclass(frozen=True)
class Costs:
    """What each repair costs: joining a turn to the message before, renaming its role, adding an empty message."""

    merge: float = 1.0
    relabel: float = 2.5
    insert: float = 2.0


def _inserted(before: int, role: int) -> tuple[int, ...] | None:
    """The fewest messages that must come between; None if the role can't follow at all."""
    if (before, role) in LEGAL:
        return ()
    return next(((m,) for m in (USER, ASSISTANT) if {(before, m), (m, role)} <= LEGAL), None)


def _steps(costs: Costs) -> dict[str | None, list[list[tuple[float, str]]]]:
    """For each given role: cost and kind of the cheapest step from one state to another."""
    table = {}
    for given in (*ROLES[1:], None):
        table[given] = [[(_FAR, "")] * 4 for _ in ROLES]
        for before in range(4):
            for role in (SYSTEM, USER, ASSISTANT):
                label = 0.0 if ROLES[role] == given else costs.relabel
                between = _inserted(before, role)
                options = [(costs.merge, "merge")] if before == role else []
                if between is not None:
                    options.append((costs.insert * len(between), "new"))
                if options:
                    cost, kind = min(options)
                    table[given][before][role] = (label + cost, kind)
    return table


def _known_role(role: str | None) -> str | None:
    name = (role or "").strip().lower()
    name = SAME_ROLE.get(name, name)
    return name if name in ROLES[1:] else None


def _advance(costs: list[float], steps: list[list[tuple[float, str]]]) -> tuple[list[float], list[int]]:
    """Lowest cost of each state after a turn, and the state before from which it comes."""
    best = [min((costs[p] + steps[p][q][0], p) for p in range(4)) for q in range(4)]
    return [c for c, _ in best], [p for _, p in best]


def _whole_cost(roles: list[str | None], table: dict) -> list[list[float]]:
    """Lowest cost from each state before some turns to each state after them."""
    rows = []
    for start in range(4):
        costs = [0.0 if s == start else _FAR for s in range(4)]
        for role in roles:
            costs, _ = _advance(costs, table[role])
        rows.append(costs)
    return rows


def _best_path(roles: list[str | None], start: int, end: int | None, table: dict) -> list[int]:
    """The state after each turn on the cheapest path; ties go to the first state."""
    costs, back = [0.0 if s == start else _FAR for s in range(4)], []
    for role in roles:
        costs, came_from = _advance(costs, table[role])
        back.append(came_from)
    state = costs.index(min(costs)) if end is None else end
    path = []
    for came_from in reversed(back):
        path.append(state)
        state = came_from[state]
    return path[::-1]


def _borders(edges: list, table_size: int = 4) -> dict[int, tuple[int, int | None, bool]]:
    """By partition: the state in which its first conversation goes on, the one in which its last must end, if it does.

    ``edges`` has for each partition its first and last conversation and the
    whole cost of the turns that it holds of each.
    """
    begins, ends, k = {}, {}, 0
    while k < len(edges):
        chain = [k]  # partitions that hold parts of one conversation
        while chain[-1] + 1 < len(edges) and edges[chain[-1]]["last"] == edges[chain[-1] + 1]["first"]:
            chain.append(chain[-1] + 1)
            if edges[chain[-1]]["first"] != edges[chain[-1]]["last"]:
                break
        if len(chain) > 1:
            costs, back = [0.0 if s == START else _FAR for s in range(table_size)], []
            for place, at in enumerate(chain):
                part = edges[at]["last_cost" if place == 0 else "first_cost"]
                best = [min((costs[p] + part[p][q], p) for p in range(4)) for q in range(4)]
                costs = [c for c, _ in best]
                back.append([p for _, p in best])
            state = costs.index(min(costs))
            for at, came_from in zip(reversed(chain), reversed(back)):
                ends.setdefault(at, {})["first" if at != chain[0] else "last"] = state
                state = came_from[state]
                if at != chain[0]:
                    begins[at] = state
        k = max(chain[-1], k + 1) if len(chain) > 1 else k + 1
    return {e["part"]: (begins.get(i), ends.get(i, {}).get("first"), ends.get(i, {}).get("last"),
                        i + 1 < len(edges) and edges[i + 1]["first"] == e["last"]) for i, e in enumerate(edges)}


def repair_roles(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Make every conversation follow the automaton with the cheapest repairs, and render it turn by turn.

    ``turns`` has conv_id, turn, role, text.  A legal conversation may open
    with one system message; then user and assistant alternate, beginning with
    the user.  Dynamic programming over the automaton finds for each
    conversation the cheapest mix of merging a turn into the message before,
    giving it another role, and inserting an empty message.

    Returns one row per turn: conv_id, turn, role, new_role, action (keep,
    merge or relabel, or both), inserted (roles of the empty messages put
    before it) and rendered.  Joined in order of turn, a conversation's
    ``rendered`` pieces are its whole text in chat markup.  Markup inside a turn's
    text is broken by a space, so that it can't pose as a message.

    Only system, user and assistant have a place in the automaton, so a tool's message becomes the speech of one of them.
    A null text is empty and an unknown or null role can be any at the price of
    a relabel.  Rows of equal turn follow each other by role and a hash of their text, repeated
    ones too; null turns come first, and rows without conv_id are one conversation.

    Conversations of any length work: turns are dealt by (conv_id, turn), and
    a part's cost from each state to each other is all that its neighbours need.
    """
    order = ["conv_id", "turn", "role", F.xxhash64("text")]  # Spark samples these columns to the driver, so not the texts
    staged = checkpointed(turns.select("conv_id", "turn", "role", "text").repartitionByRange(*order).sortWithinPartitions(*order, "text")
                          .withColumn("part", F.spark_partition_id()))
    table = _steps(costs)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The partition's first and last conversation, and the cost of what it holds of them."""
        first = last = None
        first_roles, last_roles, part = [], [], None
        for rows in batches:
            for conv, role, part in zip(rows["conv_id"].astype("Int64").astype(str), rows["role"], rows["part"]):
                first = conv if first is None else first
                if conv != last:
                    last, last_roles = conv, []
                last_roles.append(_known_role(role))
                if conv == first:
                    first_roles.append(_known_role(role))
        if part is not None:
            yield pd.DataFrame({"part": [part], "first": [first], "last": [last],
                                "first_cost": [_whole_cost(first_roles, table)],
                                "last_cost": [_whole_cost(last_roles, table)]})

    edges = (staged.select("conv_id", "role", "part")
             .mapInPandas(measure, "part int, first string, last string, first_cost array<array<double>>, "
                                   "last_cost array<array<double>>").orderBy("part").collect())
    borders = _borders(edges)

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, opening = [], True
        for rows in batches:
            held.append(rows)
            ready = pd.concat(held, ignore_index=True)
            ids = ready["conv_id"].astype("Int64").astype(str)
            going_on = ids == ids.iloc[-1]
            held = [ready[going_on]]
            if not going_on.all():
                yield _repaired(ready[~going_on], borders, table, opening, closing=False)
                opening = False
        if held:
            yield _repaired(held[0], borders, table, opening, closing=True)

    return staged.mapInPandas(repair, "conv_id long, turn long, role string, new_role string, action string, "
                                      "inserted array<string>, rendered string")


def _repaired(rows: pd.DataFrame, borders: dict, table: dict, opening: bool, closing: bool) -> pd.DataFrame:
    """Repair whole conversations, or a partition's part of its first (``opening``) and last (``closing``) one."""
    out = []
    begin, first_end, last_end, goes_on = borders[int(rows["part"].iloc[0])]
    ids = rows["conv_id"].astype("Int64").astype(str)
    groups = [g for _, g in rows.groupby(ids, sort=False)]
    for k, group in enumerate(groups):
        is_first, is_last = opening and k == 0, closing and k == len(groups) - 1
        state = begin if is_first and begin is not None else START
        end = first_end if is_first and begin is not None else last_end if is_last and goes_on else None
        roles = [_known_role(r) for r in group["role"]]
        path = _best_path(roles, state, end, table)
        for place, (conv, turn, role, text, known, new) in enumerate(
                zip(group["conv_id"], group["turn"], group["role"], group["text"], roles, path)):
            merged = table[known][state][new][1] == "merge"
            between = () if merged else _inserted(state, new)
            body = (text or "").replace("<|", "< |")
            close = "<|im_end|>\n"
            lead = "\n" if merged else (close if state != START else "") + "".join(
                f"<|im_start|>{ROLES[m]}\n{close}" for m in between) + f"<|im_start|>{ROLES[new]}\n"
            ends_here = place == len(roles) - 1 and not (is_last and goes_on)
            action = " and ".join(w for w, is_so in (("relabel", known != ROLES[new]), ("merge", merged)) if is_so)
            out.append((conv, turn, role, ROLES[new], action or "keep", [ROLES[m] for m in between],
                        lead + body + (close if ends_here else "")))
            state = new
    found = pd.DataFrame(out, columns=["conv_id", "turn", "role", "new_role", "action", "inserted", "rendered"])
    return found.astype({"conv_id": "Int64", "turn": "Int64"})
