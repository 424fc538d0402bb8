"""Brute-force reference implementations of the analyses that cannot be expressed in SQL."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import numpy as np


def detect_bursts_in_arrival_order(
    logins: Iterable[tuple], window_seconds: int = 2
) -> list[tuple]:
    """Detect failed-login bursts in arrival order, using a watermark and a deadline heap to expire failures."""
    watermark = float("-inf")
    deadlines = []
    pending = defaultdict(list)
    alerts = []

    def expire(cutoff: float) -> None:
        while deadlines and deadlines[0][0] < cutoff:
            expired = pending.pop(heapq.heappop(deadlines)[1], [])
            if len(expired) > 1:
                alerts.append((*expired[0], len(expired)))

    for seq, user, ip, event_type, event_time in sorted(logins):
        if event_time is None:
            continue
        watermark = max(watermark, event_time)
        expire(watermark)
        if event_type == "fail" and user is not None:
            pending[user].append((seq, user, ip, event_time))
            heapq.heappush(deadlines, (event_time + window_seconds, user))
    expire(float("inf"))
    return alerts


def compute_order_status_changes(
    order_events: Iterable[tuple], timeout_seconds: int = 900
) -> list[tuple]:
    """Re-evaluate all create events seen so far after each event and record every status change."""
    watermark = float("-inf")
    statuses = {}
    payments = defaultdict(list)
    changes = []
    for trigger_seq, order_id, event_type, event_time in sorted(order_events):
        if order_id is None or event_time is None:
            continue
        watermark = max(watermark, event_time)
        if event_type == "create":
            statuses[trigger_seq, order_id, event_time] = None
        elif event_type == "pay":
            payments[order_id].append((event_time, trigger_seq))
        for (seq, created_order_id, created_at), previous_status in statuses.items():
            is_paid = any(
                (created_at, seq) < payment
                and payment[0] < created_at + timeout_seconds
                for payment in payments[created_order_id]
            )
            status = (
                "success"
                if is_paid
                else "timeout" if watermark >= created_at + timeout_seconds else None
            )
            if status != previous_status:
                statuses[seq, created_order_id, created_at] = status
                changes.append(
                    (
                        seq,
                        created_order_id,
                        status,
                        trigger_seq,
                        previous_status is not None,
                    )
                )
    return changes + [
        (seq, order_id, "timeout", None, False)
        for (seq, order_id, _), last_status in statuses.items()
        if not last_status
    ]


def find_components(edges: Iterable[tuple]) -> list[set]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier:
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
            component = component | frontier
        unvisited -= component
        components.append(component)
    return components


def compute_depths(edges: Sequence[tuple], start: object) -> dict:
    depths, frontier, depth = {}, {start}, 0
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            dst for src, dst in edges if src in frontier and dst not in depths
        }, depth + 1
    return {node: depths.get(node) for edge in edges for node in edge}


def find_attack_rings(logins: Iterable[tuple]) -> list[tuple]:
    failure_counts = Counter(
        (user, ip)
        for _, user, ip, event_type, _ in logins
        if event_type == "fail" and user is not None and ip
    )
    rows = []
    for ring in find_components(
        edge for edge, count in failure_counts.items() if count > 1
    ):
        users = [member for member in ring if isinstance(member, int)]
        rows += [
            (user, min(users), len(users), len(ring) - len(users)) for user in users
        ]
    return rows


def solve_pagerank(edges: Sequence[tuple], damping: float = 0.85) -> dict:
    """Compute PageRank by solving for the stationary distribution of the dense random-walk transition matrix."""
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    node_index = {node: i for i, node in enumerate(nodes)}
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(num_nodes) - damping * transition.T,
                np.full(num_nodes, (1 - damping) / num_nodes),
            ),
        )
    )


def compute_roc_auc(scores_and_labels: Iterable[tuple]) -> float:
    """Return the probability that a positive ``(score, label)`` outscores a negative one, counting ties as half."""
    scores, labels = map(np.array, zip(*scores_and_labels))
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(differences).mean() + 1) / 2)
