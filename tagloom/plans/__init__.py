"""Utilities for scalable query plans: size checks, checkpoints and skew-resistant scans."""
