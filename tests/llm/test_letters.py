from ratingkit.llm import language


def test_signs_and_numbers_are_no_letters():
    assert not any(map(language.has_letter, ["", "½ ² ① 12_3 !", "٣"]))
    assert all(map(language.has_letter, ["1a", "我", "½ß", "ªº"]))
