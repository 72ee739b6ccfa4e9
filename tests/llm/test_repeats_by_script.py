"""Repeated passages in scripts that put no spaces between words."""

from skymart.llm.repeated_passages import without_repeats


def test_repeats_without_spaces_are_removed(spark):
    shared = "昨日は友人と一緒に公園を散歩しました。桜の花がとてもきれいに咲いていたので、写真をたくさん撮って帰りました。"
    thai = "เมื่อวานนี้ฉันไปเดินเล่นที่สวนสาธารณะกับเพื่อน แล้วเราก็ไปกินข้าวเย็นด้วยกันที่ร้านอาหารใกล้บ้านของฉันจนถึงเวลาค่ำ"
    texts = [shared, "今日は家で本を読んで過ごしました。" + shared + "明日は海へ行くつもりです、たぶん。", thai, "ใหม่\n" + thai, "はい。", "はい。", "「" + shared[:-1] + "。」" + shared]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in without_repeats(table).collect()}
    assert kept[0] == shared and kept[1] == texts[1].replace(shared, "") and kept[2] == thai
    assert kept[3] == "ใหม่\n" and kept[5] == "はい。" and kept[6] == texts[6].removesuffix(shared)
