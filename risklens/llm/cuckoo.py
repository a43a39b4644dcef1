"""A cuckoo filter over fixed-size digests, backed by the full keys."""

from __future__ import annotations

from array import array

SLOTS = 4
MAX_MOVES = 128


class CuckooIndex:
    """Live digests of one task: short tags in a cuckoo table, full keys and values behind them.

    A lookup reads the tags of two buckets. Only a tag that matches leads to the
    stored key, which decides. When an insertion finds no free slot after
    ``MAX_MOVES`` moves, the table doubles and is filled again from the stored keys.
    Keys are ``bytes`` of 12 or more with evenly spread bits, such as SHA-256 digests.
    """

    def __init__(self, buckets: int = 256):
        self._keys: list[bytes | None] = []
        self._values: list = []
        self._free: list[int] = []
        self._allot(buckets)

    def __len__(self) -> int:
        return len(self._keys) - len(self._free)

    def _allot(self, buckets: int) -> None:
        self._mask = buckets - 1  # the bucket count is a power of two
        self._tags = array("H", bytes(2 * SLOTS * buckets))  # 0: a free slot
        self._entries = array("q", bytes(8 * SLOTS * buckets))

    def _place(self, key: bytes) -> tuple[int, int, int]:
        tag = int.from_bytes(key[8:10], "little") or 1
        first = int.from_bytes(key[:8], "little") & self._mask
        return tag, first, self._other(first, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995 & self._mask)

    def _slot(self, key: bytes) -> int:
        tag, first, second = self._place(key)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self._tags[slot] == tag and self._keys[self._entries[slot]] == key:
                    return slot
        return -1

    def get(self, key: bytes, default=None):
        slot = self._slot(key)
        return default if slot < 0 else self._values[self._entries[slot]]

    def put(self, key: bytes, value) -> None:
        """Insert ``key``, or replace its value when it is live."""
        slot = self._slot(key)
        if slot >= 0:
            self._values[self._entries[slot]] = value
            return
        if self._free:
            entry = self._free.pop()
            self._keys[entry], self._values[entry] = key, value
        else:
            entry = len(self._keys)
            self._keys.append(key)
            self._values.append(value)
        if not self._seat(key, entry):
            self._grow()

    def _seat(self, key: bytes, entry: int) -> bool:
        tag, bucket, second = self._place(key)
        for choice in (bucket, second):
            for slot in range(choice * SLOTS, choice * SLOTS + SLOTS):
                if not self._tags[slot]:
                    self._tags[slot], self._entries[slot] = tag, entry
                    return True
        for move in range(MAX_MOVES):
            slot = bucket * SLOTS + move % SLOTS
            tag, self._tags[slot] = self._tags[slot], tag
            entry, self._entries[slot] = self._entries[slot], entry
            bucket = self._other(bucket, tag)
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self._tags[slot]:
                    self._tags[slot], self._entries[slot] = tag, entry
                    return True
        return False

    def _grow(self) -> None:
        buckets = self._mask + 1
        while True:
            buckets *= 2
            self._allot(buckets)
            if all(self._seat(key, entry) for entry, key in enumerate(self._keys) if key is not None):
                return

    def remove(self, key: bytes) -> bool:
        """Delete ``key``; returns whether it was live."""
        slot = self._slot(key)
        if slot < 0:
            return False
        entry = self._entries[slot]
        self._tags[slot] = 0
        self._keys[entry] = self._values[entry] = None
        self._free.append(entry)
        return True

    def items(self):
        """Live keys with their values, in order of insertion where no key was removed."""
        return ((k, v) for k, v in zip(self._keys, self._values) if k is not None)
