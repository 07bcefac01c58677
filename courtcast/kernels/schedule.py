"""Conjugate gradient kernels for schedule ratings, each run on one block of teams or of game appearances.

A block is a dictionary of arrays. A message pairs a destination block id with entries to merge into that block, keyed
by (topic, sender id). Blocks exchange team keys once to build routing tables, and then send only the values.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np

Block = dict[Any, Any]
Messages = Iterator[tuple[int, Block]]

SIDES = ("team_id", "opp_team_id")


def index_appearances(rows: Block) -> Block:
    """For each side, group the distinct teams by their team block and map each appearance to its team's index."""
    block = {}
    for side in SIDES:
        keys = np.stack([rows["season"], rows[side]])
        block_ids = rows[f"{side}_home"]
        ranks = _dense_ranks(keys)
        _, first_rows, indices = np.unique(
            block_ids * np.int64(len(block_ids)) + ranks,
            return_index=True,
            return_inverse=True,
        )
        unique_block_ids, starts = np.unique(block_ids[first_rows], return_index=True)
        block[side] = {
            "places": indices.astype(np.int32),
            "homes": unique_block_ids.tolist(),
            "cuts": starts[1:],
        }
        block[f"{side}_keys"] = keys[:, first_rows]
    return block


def introduce_teams(number: int, block: Block) -> Messages:
    """Send each team block the keys of its teams that this appearance block references."""
    for side in SIDES:
        for block_id, keys in zip(
            block[side]["homes"],
            np.split(block[f"{side}_keys"], block[side]["cuts"], axis=1),
        ):
            yield block_id, {(side, number): keys}


def locate_teams(number: int, block: Block) -> Messages:
    """Resolve the received team keys to indices in this block. The block's teams must be sorted."""
    message_keys = [key for key in block if isinstance(key, tuple)]
    keys = [
        np.stack([block["season"], block["team_id"]]),
        *map(block.get, message_keys),
    ]
    indices = np.split(
        _dense_ranks(np.hstack(keys)).astype(np.int32),
        np.cumsum([part.shape[1] for part in keys]),
    )
    yield number, dict(zip(message_keys, indices[1:]))


def send_gaps(carry: float, step: float, number: int, block: Block) -> Messages:
    """Send the teams' preconditioned residuals after a solver step to the appearance blocks that reference them."""
    residuals = _compute_residuals(_update_ratings(block, carry, step))
    for block_id, indices in _get_received_messages(block, "team_id").items():
        yield block_id, {("gaps", number): residuals[indices]}


def send_sums(number: int, block: Block) -> Messages:
    """Sum an appearance block's preconditioned residuals by opponent and send them to the opponents' team blocks."""
    residuals = np.concatenate(list(_get_received_messages(block, "gaps").values()))
    opponents = block["opp_team_id"]
    sums = np.bincount(opponents["places"], residuals[block["team_id"]["places"]])
    for block_id, values in zip(opponents["homes"], np.split(sums, opponents["cuts"])):
        yield block_id, {("sums", number): values}


def take_step(carry: float, step: float, number: int, block: Block) -> Messages:
    """Apply a solver step to a team block and attach the sums of the opponents' new preconditioned residuals."""
    opponent_residuals = np.zeros(len(block["n_games"]))
    for sender_id, sums in _get_received_messages(block, "sums").items():
        opponent_residuals[block["opp_team_id", sender_id]] += sums
    yield number, _update_ratings(block, carry, step) | {
        "opponent_gaps": opponent_residuals
    }


def progress(block: Block) -> tuple[float, float, float]:
    """Return a block's largest absolute preconditioned residual and the two partial dot products for the next step."""
    preconditioned = _compute_residuals(block)
    residual = np.nan_to_num(block["residual"])
    return (
        np.abs(preconditioned).max(),
        preconditioned @ residual,
        preconditioned @ (residual - block["opponent_gaps"]),
    )


def _compute_residuals(block: Block) -> np.ndarray:
    """Return each team's preconditioned residual, `residual / (n_games + 1)`, or 0 if it has no margins."""
    return np.nan_to_num(block["residual"]) / (block["n_games"] + 1)


def _update_ratings(block: Block, carry: float, step: float) -> Block:
    """Step the ratings along a new search direction. The `effect` entry is the system matrix times that direction."""
    direction = _compute_residuals(block) + carry * block.get("direction", 0)
    matvec = (
        block["residual"]
        - block.get("opponent_gaps", 0)
        + carry * block.get("effect", 0)
    )
    return {
        "n_games": block["n_games"],
        "rating": block.get("rating", 0) + step * direction,
        "residual": block["residual"] - step * matvec,
        "direction": direction,
        "effect": matvec,
    }


def _get_received_messages(block: Block, topic: str) -> dict[int, np.ndarray]:
    """Return the payloads received for a topic, keyed and ordered by sender id."""
    message_keys = sorted(
        key for key in block if isinstance(key, tuple) and key[0] == topic
    )
    return {key[1]: block[key] for key in message_keys}


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each (season, team) key."""
    seasons, teams = (np.unique(values, return_inverse=True)[1] for values in keys)
    return np.unique(seasons * len(teams) + teams, return_inverse=True)[1]
