"""Structured Streaming: watermarked minute windows, online clustering, and restartable sinks."""
