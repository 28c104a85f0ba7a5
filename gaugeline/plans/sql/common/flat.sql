"(?:[^"\\]|\\.)*"|[^{}"]
