"""Shift choice by prices, its lower bound and the least shortfall against trying every combination."""

import itertools

import numpy as np
import pytest

from tillwise.operators.shift_prices import Site, choose_shifts, least_shortfall, slot_matrix

SLOTS = 12
SHAPES = np.array([((1 << length) - 1) << start for length in (3, 5, 7) for start in range(SLOTS - length + 1)])


def small_site(rng, people, days):
    covers = slot_matrix(SHAPES, SLOTS)
    free = rng.random((people, days, SLOTS)) < 0.93
    barred = np.where(((1 - free[:, :, None, :]) * covers).sum(-1) > 0, np.inf, 0).astype(np.float32)
    required = np.zeros((days, SLOTS))
    for day in range(days):
        start, end = sorted(rng.choice(SLOTS + 1, 2, replace=False))
        required[day, start:end] = 1
        required[day, (start + end) // 2:end] += people > 2
    floor = rng.choice([0.0, 1.5, 3.0], people)
    return Site(covers, barred, required, rng.choice([10.0, 14.0, 25.0], people), floor, floor + 5.0, 0.5, 0.01)


def cheapest(site):
    """Least cost over every choice of a shape or none for each person and day; None if no roster is valid."""
    people, days = site.barred.shape[:2]
    choices = [[None, *np.flatnonzero(site.barred[p, d] == 0)] for p in range(people) for d in range(days)]
    best = None
    for picks in itertools.product(*choices):
        cover, worked = np.zeros_like(site.required), np.zeros(people)
        for i, shape in enumerate(picks):
            if shape is not None:
                cover[i % days] += site.covers[shape]
                worked[i // days] += site.hours[shape]
        if (cover >= site.required).all() and (worked >= site.floor).all() and (worked <= site.cap).all():
            cost = site.rate @ worked
            best = cost if best is None else min(best, cost)
    return best


@pytest.mark.parametrize("people, days", [(2, 1), (1, 2)])
def test_cost_and_bound_against_every_roster(people, days):
    rng = np.random.default_rng(people)
    valid = 0
    for _ in range(25):
        site = small_site(rng, people, days)
        best = cheapest(site)
        if best is None:
            continue
        valid += 1
        roster = choose_shifts(site)
        assert site.prices()[0] <= best + 1e-6
        assert roster.cost() <= 1.05 * best + 1e-6
        assert (roster.missing <= 0).all() and (roster.worked <= site.cap + site.slack).all()
    assert valid >= 5


def test_least_shortfall_against_every_choice():
    rng = np.random.default_rng(3)
    short = 0
    for _ in range(60):
        required = rng.integers(0, 4, SLOTS).astype(float)
        options = [slot_matrix(rng.choice(SHAPES, rng.integers(0, 9), replace=False), SLOTS) for _ in range(4)]
        want = min(np.maximum(required - sum(picks, np.zeros(SLOTS)), 0).sum()
                   for picks in itertools.product(*[[np.zeros(SLOTS), *o] for o in options]))
        missing, proven = least_shortfall(required, options)
        assert proven and missing.sum() == want
        short += want > 0
    assert short > 10


def test_nobody_and_nothing_to_do():
    assert least_shortfall(np.ones(SLOTS), [])[0].sum() == SLOTS
    site = Site(slot_matrix(SHAPES, SLOTS), np.zeros((2, 1, len(SHAPES)), np.float32), np.zeros((1, SLOTS)),
                np.array([10.0, 12.0]), np.zeros(2), np.full(2, 9.0), 0.5, 0.01)
    assert (choose_shifts(site).chosen < 0).all()


def test_long_days_are_proven_in_few_steps():
    """Made up: a dozen people with every run of 6 to 12 of 30 slots, most of them within longer ones."""
    rng = np.random.default_rng(4)
    runs = np.array([((1 << length) - 1) << start for length in range(6, 13) for start in range(31 - length)])
    options = [slot_matrix(runs[rng.random(len(runs)) < 0.9], 30) for _ in range(12)]
    required = rng.integers(2, 12, 30).astype(float)
    missing, proven = least_shortfall(required, options, most_steps=2000)
    assert proven and missing.sum() == least_shortfall(required, options)[0].sum() == 45
