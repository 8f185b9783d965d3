"""Article text of web pages."""

import html
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from docfold.llm.extraction import BUCKETS, add_named_words, article_column, article_texts, leaf_blocks, learned_words, made_up_page, page_articles, trained_labeller, word_vectors


def test_blocks():
    page = ("<!-- no --><div class='Side bar'>a&amp;b <b>c\n d</b><br>e<p>one<p>two <i>x</p> tail <script>var t='</p>'</script>end</div>"
            "<a title='x > y' href=/>link</a>&nbsp;<style>p{}</style>")
    blocks = leaf_blocks(page)
    assert [text for text, _ in blocks] == ["a&b c d e", "one", "two x", "tail end", "link"]
    assert blocks[0][1] == {"div", "side", "bar"} and blocks[2][1] == {"div", "side", "bar", "p"}
    assert leaf_blocks("") == [] and leaf_blocks("<div><p>") == [] and leaf_blocks("a < b </nope>")[0][0] == "a < b"


def test_made_up_pages_and_labeller():
    rng, wrong, count = random.Random(77), 0, 0
    named = np.zeros((2, BUCKETS), np.int64)
    for _ in range(500):
        add_named_words(named, made_up_page(rng)[0])
    words = word_vectors(named)
    for _ in range(200):
        page, labels = made_up_page(rng)
        blocks = leaf_blocks(page)
        assert len(blocks) == len(labels)
        kept = article_texts([page], trained_labeller(), words)[0].split("\n")
        wanted = [text for (text, _), label in zip(blocks, labels) if label]
        wrong += len(set(wanted) ^ set(kept) - {""})
        count += len(labels)
    assert wrong < 0.05 * count


# The pages below are made up for the test.
STORY = ["The old bridge over the river was closed in the spring, when the council found cracks in two of its pillars.",
         "Engineers spent most of the summer under the arches, and their report fills more than three hundred pages.",
         "It will be a year at least before the first cars can cross the water again, the mayor told the people of the town."]
ABOUT_COOKIES = ["Most of the banners that ask us to accept cookies were never meant for the people who have to read them.",
                 "When the law came into force, every website had to say which cookies it would use, and for what, before a visit could continue.",
                 "A study of the settings behind these banners found that it took nine clicks to decline, but only one to accept them all."]
COOKIES = "We use cookies to improve your experience on this website. Accept all cookies or manage your preferences."
GERMAN = ["Die alte Brücke über den Fluss wurde im Frühjahr gesperrt, als man Risse in zwei Pfeilern fand.",
          "Den größten Teil des Sommers verbrachten die Ingenieure unter den Bögen, und ihr Bericht hat dreihundert Seiten."]
FINNISH = ["Vanha silta joen yli suljettiin keväällä, kun sen kahdesta pilarista löytyi halkeamia ja vettä oli päässyt sisään.",
           "Insinöörit olivat suurimman osan kesästä kaarien alla, ja heidän raporttinsa on yli kolmesataa sivua pitkä, mutta se ei ole vielä valmis."]

#: Words of running text, then of furniture by the name of its box, in three languages.
SITES = [
    ("the of and to in a is that it was for on with as his they at be this had from by not but were which have an one would there when who its more than before first people", {
        "nav": "home products about us contact news services shop search login help", "footer": "copyright all rights reserved terms privacy imprint legal",
        "cookie": "we use cookies to improve your experience on this website accept all cookies or manage your preferences decline settings",
        "ad": "buy now and save free shipping on all orders today only sale offer discount", "newsletter": "subscribe to our newsletter enter your email address sign up",
        "comments": "guest wrote hours ago great post thanks reply anonymous says totally agree likes reply report"}),
    ("der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wurde bei man über ihr unter zwei", {
        "nav": "startseite produkte über uns kontakt suche hilfe", "cookie": "wir verwenden cookies akzeptieren ablehnen oder einstellungen", "footer": "impressum datenschutz alle rechte vorbehalten"}),
    ("ja on ei se että oli hän mutta joka kun ovat niin kuin sen yli alla heidän tämä olivat vielä jo vain ole sitä siitä kanssa mukaan jälkeen", {
        "nav": "etusivu tuotteet yhteystiedot haku ohje", "cookie": "käytämme evästeitä hyväksy kaikki evästeet tai muuta asetuksia", "footer": "kaikki oikeudet pidätetään tietosuoja"})]


@pytest.fixture(scope="module")
def words(spark):
    """What 600 pages whose boxes have names tell of their words."""
    rng = random.Random(8)

    def page(prose, furniture):
        some = lambda words, n: " ".join(rng.choice(words.split()) if rng.random() < 0.8 else "".join(rng.choices("abdeiklmnorstu", k=6)) for _ in range(n))
        article = "".join(f"<p>{some(prose, rng.randint(10, 60))}</p>" for _ in range(rng.randint(2, 8)))
        boxes = [f"<div class='{name}'>{some(text, rng.randint(4, 20))}</div>" for name, text in furniture.items()]
        return f"<body>{''.join(boxes[:2])}<article>{article}</article>{''.join(boxes[2:])}</body>"

    return learned_words(spark.createDataFrame([(page(*SITES[i % 3]),) for i in range(600)] + [(None,), ("",)], "html string"))


@pytest.mark.parametrize("before, story, inside, after", [
    ("", STORY, f"<div>{COOKIES}</div>", ""),
    ("", ABOUT_COOKIES, "", ""),
    (f"<div>{COOKIES}</div>", ABOUT_COOKIES, "", "<div>Copyright, all rights reserved. Terms, privacy, imprint</div>"),
    ("<div><ul><li>Home</li><li>Products</li><li>About us</li><li>Contact</li></ul></div>", STORY, "", "<div>Copyright, all rights reserved. Terms, privacy, imprint</div>"),
    ("", STORY, "<div>Buy now and save: free shipping on all orders today only!</div>", "<div><p>Subscribe to our newsletter</p><p>Enter your email address</p></div>"),
    (f"<div>{COOKIES}</div>", STORY, "", "<div><p>Guest wrote 3 hours ago: great post, thanks! Reply</p><p>Anonymous says: totally agree. 2 likes, reply, report</p></div>"),
    ("", GERMAN, "<div>Wir verwenden Cookies. Akzeptieren, ablehnen oder Einstellungen</div>", ""),
    ("<div>Etusivu Tuotteet Yhteystiedot Haku</div>", FINNISH, "<div>Käytämme evästeitä. Hyväksy kaikki evästeet tai muuta asetuksia</div>", ""),
])
@pytest.mark.parametrize("box", ["<div class='text'>", "<div>"])
def test_pages_without_telling_names(words, before, story, inside, after, box):
    first, *rest = (f"<p>{text}</p>" for text in story)
    page = f"<html><body>{before}{box}{first}{inside}{''.join(rest)}</div>{after}</body></html>"
    assert article_texts([page], trained_labeller(), words) == ["\n".join(story)]


def test_whole_table(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = page_articles(spark, sf001).collect()
    assert len(rows) == len(pages)
    for r in rows:
        inside = re.search("<article>(.*)</article>", pages[r.page_id], re.S)[1]
        lines = [" ".join(html.unescape(re.sub("<[^>]*>", "", part)).split()) for part in re.split("</?(?:p|h1)>", inside)]
        assert r.text == "\n".join(line for line in lines if line) and r.n_chars == len(r.text)


@pytest.mark.parametrize("page", [None, "", "<nav><a>Home</a></nav>"])
def test_pages_without_text(spark, page):
    row = spark.createDataFrame([(page,)], "html string").select(article_column(spark, F.col("html")).alias("text")).first()
    assert row.text == ""
