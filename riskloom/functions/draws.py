"""Deterministic random values and hash buckets.

Each value is a hash of a seed, a salt and the row's key. It does not depend on partitioning or row
order, so a task retried after executor loss generates the same values.
"""

import numpy as np

from riskloom.functions.sqltext import literal

HASH_BUCKETS = 100_000

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def draw(seed: int, salt: str, *keys: str) -> str:
    """Generate a uniform 64-bit integer. Different salts give independent values for the same row."""
    return f"xxhash64({literal(seed)}, {literal(salt)}, {', '.join(keys)})"


def random_int(limit: int, seed: int, salt: str, *keys: str) -> str:
    """Generate a uniform integer from 0 to ``limit - 1``."""
    return f"pmod({draw(seed, salt, *keys)}, {literal(limit)})"


def random_uniform(seed: int, salt: str, *keys: str) -> str:
    """Generate a uniform double in [0, 1)."""
    return f"(shiftrightunsigned({draw(seed, salt, *keys)}, 11) / {literal(2.0**53)})"


def random_uniform_array(prefix: int, keys: np.ndarray) -> np.ndarray:
    """Compute ``random_uniform`` in NumPy for an array of 64-bit keys. ``prefix`` is ``xxhash64(seed, salt)``."""
    p1, p2, p3, p4, p5 = _XXH64_PRIMES
    hashes = keys.view(np.uint64) * p2
    hashes = (hashes << 31 | hashes >> 33) * p1 ^ (prefix + p5 + 8) % 2**64
    hashes = (hashes << 27 | hashes >> 37) * p1 + p4
    hashes = (hashes ^ hashes >> 33) * p2
    hashes = (hashes ^ hashes >> 29) * p3
    return ((hashes ^ hashes >> 32) >> 11) / 2.0**53


def random_normal(seed: int, salt: str, *keys: str) -> str:
    """Generate a standard normal double using the Box-Muller transform."""
    radius = random_uniform(seed, f"{salt}:radius", *keys)
    angle = random_uniform(seed, f"{salt}:angle", *keys)
    return f"(sqrt(-2 * ln(1 - {radius})) * cos(2 * pi() * {angle}))"


def hash_bucket(text: str, n_buckets: int = HASH_BUCKETS) -> str:
    """Hash a string to a bucket that depends only on its value and is stable across processes. Preserves nulls."""
    return f"if({text} IS NULL, NULL, CAST(pmod(xxhash64({text}), {n_buckets}) AS INT))"
