"""Memory of the classifier's features. The texts are made up for the test."""

import subprocess
import sys

SCRIPT = """
import sys
import pyarrow as pa
sys.path.insert(0, {root!r})
from paddock.llm.text_classifier import indicators
texts = pa.array([" ".join("w%d" % (i * j % 977) for j in range(20)) for i in range(10_000)])
text, feature = indicators(texts)
assert len(set(text.tolist())) == 10_000
# getrusage would also count the peak of the process that started this one.
print(next(int(line.split()[1]) for line in open("/proc/self/status") if line.startswith("VmHWM")) // 1024)
"""


def test_many_short_texts_need_little_memory():
    root = __file__.split("/tests/llm/")[0]
    used = subprocess.run([sys.executable, "-c", SCRIPT.format(root=root)], capture_output=True, text=True, check=True).stdout
    assert int(used) < 300
