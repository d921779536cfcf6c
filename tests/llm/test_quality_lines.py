"""Lines that cleaning takes out for what they are, in made-up texts."""

from __future__ import annotations

import pytest

from tracksmith.llm import quality

STORY = "The river rose in the night.\nBy noon it had reached the mill, and nobody slept.\nThe miller moved his flour upstairs."


@pytest.mark.parametrize("line", [
    "This work is licensed under the GNU General Public License, version 3.", "© 2020 Mill Press", "We use cookies to improve this site.",
    "Read more about the old mill", "Home|About|Contact|Press",
])
def test_line_falls(line):
    assert quality.clean(f"{STORY}\n{line}")[:2] == (STORY, len(line))


def test_menu_with_one_item_a_line_falls():
    menu = "\n".join(f"Item {i}" for i in range(60))
    assert quality.clean(menu)[0] == ""
    assert quality.clean(f"{menu}\n\n{STORY}")[0].strip() == STORY


@pytest.mark.parametrize("text", [
    STORY, "Chapter One\n" + STORY, "The night was long and the river\nrose until it had reached the old\nmill by noon. Nobody slept, and the\nmiller moved his flour.",
    STORY + "\n" + "The council then talked about its privacy policy " + "and about the mill and the river " * 9 + "until dawn.",
])
def test_text_stays(text):
    assert quality.clean(text)[0] == text


@pytest.mark.parametrize("line", [
    "Terms and conditions of the peace treaty were agreed in 1648.", "By then the river had reached the mill." + " " * 60,
    "မြစ်ရေ သည် ညအချိန် တွင် မြင့်တက် လာပြီး ကြိတ်စက် သို့ ရောက်ရှိ ခဲ့သည်။",
])
def test_sentences_stay(line):
    assert quality.clean(f"{STORY}\n{line}")[0] == f"{STORY}\n{line}"
