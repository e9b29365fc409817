"""Pluggable job components: video decoders, detectors, image codecs, tokenizers and text encoders."""
